"""Reusable table operators: ranking, conditional counts, legs, versions,
bags, exact quantiles and iterative graph steps."""
