"""Column expressions: field parsing, clock arithmetic, dates and geometry.

Everything here returns a ``Column`` built from built-in Spark functions, so it
runs inside whole-stage generated code with no Python in the hot path.
"""
