"""Mixing sources to target weights by subset-sum budget fitting.

Each source gets a budget of words. Documents are counted by exact length, and
how many of each length the mix takes is worked out on these counts alone: whole
passes over the source first, then an even share of every length, then a
bounded knapsack that meets the rest of the budget to the word where the
lengths allow it. Which documents of a length are taken is a seeded choice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.common import WORD, ranked, staged
from airtally.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
# All sources together give this share of all words; a source at most REPEATS times its own.
SHARE, REPEATS = 1.5, 2
# Words left for the knapsack to fit exactly.
FITTED_WORDS = 4096


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
            share: float = SHARE, repeats: int = REPEATS) -> dict[str | None, float]:
    """Words wanted of each source. Sources in code point order (null last)
    take the ``weights`` in turn. What a source cannot give, at ``repeats``
    times its size, is shared out again among the others by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    found: dict[str | None, float] = {}
    left, free = share * sum(sizes.values()), set(names)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > repeats * sizes[s]}
        if not full:
            found |= {s: weight[s] * unit for s in free}
            break
        found |= {s: float(repeats * sizes[s]) for s in full}
        free -= full
        left = share * sum(sizes.values()) - sum(found.values())
    return found


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many texts of each length (distinct, positive) to take so that their
    words come as close to ``budget`` from below as the lengths allow."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    # An even share of every length, in whole numbers.
    taken = np.array([int(c) * budget // total for c in counts.tolist()], dtype=np.int64)
    left = budget - int((lengths * taken).sum())
    order = np.argsort(-lengths)
    for i in order:
        more = min(int(counts[i] - taken[i]), max(0, left - FITTED_WORDS) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    # Bounded knapsack on the rest: bit n of a mask says that n words can be reached.
    bundles, masks, reached, limit = [], [1], 1, (1 << (left + 1)) - 1
    for i in order:
        spare, size = min(int(counts[i] - taken[i]), left // int(lengths[i])), 1
        while spare > 0:
            size = min(size, spare)
            bundles.append((i, size))
            reached |= reached << (size * int(lengths[i])) & limit
            masks.append(reached)
            spare, size = spare - size, size * 2
    at = reached.bit_length() - 1
    for (i, size), before in zip(reversed(bundles), reversed(masks[:-1])):
        if not before >> at & 1:
            taken[i] += size
            at -= size * int(lengths[i])
    return taken


def with_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                repeats: int = REPEATS, seed: int = 17) -> DataFrame:
    """``doc_id, source, text_hash, size, source_size, target, copies``: how
    often the mix takes each document, from 0 to ``repeats``.

    Size is the number of words between white space; null and empty texts have none
    and are taken as often as every text of their source. Reruns choose the same
    documents. Repeated rows are chosen one by one.
    """
    sized = staged(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    # One row for each source and length, however many documents there are.
    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    totals = {r["source"]: r["words"] for r in lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    wanted = targets(totals, weights, share, repeats)

    def plan(frame: pd.DataFrame) -> pd.DataFrame:
        source = frame["source"].iloc[0]
        source = None if pd.isna(source) else source
        size, target = totals[source], wanted[source]
        passes = min(repeats, int(target // size)) if size else 1
        frame = frame.sort_values("size", ignore_index=True)
        extra = np.zeros(len(frame), dtype=np.int64)
        some = frame["size"].to_numpy() > 0
        if passes < repeats and some.any():
            extra[some] = fit_lengths(frame["size"].to_numpy()[some], frame["n"].to_numpy()[some], round(target - passes * size))
        return frame.assign(source_size=size, target=target, passes=passes, extra=extra)[
            ["source", "size", "source_size", "target", "passes", "extra"]]

    plans = lengths.groupBy("source").applyInPandas(
        plan, "source string, size bigint, source_size bigint, target double, passes int, extra bigint")
    placed = ranked(sized.withColumn("_pick", F.xxhash64("doc_id", "text_hash", F.lit(seed))),
                    ["source", "size"], ["doc_id", "text_hash"], "_place")
    p, d = plans.alias("p"), placed.alias("d")
    return d.join(p, F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.size") == F.col("p.size"))).select(
        "d.doc_id", "d.source", "d.text_hash", "d.size", "source_size", "target",
        (F.col("passes") + (F.col("_place") < F.col("extra")).cast("int")).alias("copies"))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: ``doc_id, size, source_size, target, taken``."""
    return with_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
