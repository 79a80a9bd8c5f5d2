"""Scoring texts with a Katz back-off language model.

The model is counted on a training part of the corpus: all words, and all pairs
of neighbouring words. Small counts are discounted by Good-Turing; what the
discounts free goes to what was not seen, through back-off weights that make each
distribution sum to 1 exactly:

    P(w | h) = d * c(h, w) / (c(h) + 1)    if the pair (h, w) was seen
             = a(h) * P(w)                 otherwise
    P(w)     = d * c(w) / (N + 1)          if w was seen
             = what is left                for all unseen words together, as one class

Every pair is moved once. Texts are read in runs; a run deals its pairs, each once
per text, to slots, so that a slot holds all occurrences of its pairs. The slot
counts them and answers each run with the counts alone. A pair's slot is that of
the word before it, which keeps what a back-off weight needs in one place, with
two exceptions: pairs that end in a rare word go where that word is counted, and
pairs after a very frequent word are spread.

Only words that make up at least 1 in ``TABLE`` tokens are sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airtally.llm.common import fold, staged
from airtally.llm.near_duplicates import word_hashes
from airtally.sources.tables import read_table

TABLE = 4_000_000
# Counts above this are trusted as they are.
DISCOUNTED = 5
# Ends each text, and so also stands before the first word of the next.
END = np.uint64(2)
# Tokens of a run of texts, and on average of a slot. A longer text is a run of its own.
TOKENS_AT_ONCE = 1_000_000
# Multiplying by these spreads word numbers over the slots.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
# How many pairs after a word were seen once, twice, ...
SEEN = [f"seen{r}" for r in range(1, DISCOUNTED + 2)]


def tokens_of(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words and of its end."""
    return np.append(word_hashes(text or b""), END)


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Successive rows and their tokens, about ``TOKENS_AT_ONCE`` at a time."""
    for batch in batches:
        start, held, size = 0, [], 0
        for row, text in enumerate(batch.column("text"), 1):
            held.append(tokens_of(text.as_py()))
            size += len(held[-1])
            if size >= TOKENS_AT_ONCE or row == len(batch):
                yield batch.slice(start, row - start), held
                start, held, size = row, [], 0


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, n, used``: how often each word occurs in the run's training texts, and in all its texts."""
    for rows, texts in runs(batches):
        learns = np.repeat(rows.column("learns").to_numpy(zero_copy_only=False), [len(t) for t in texts])
        found = pa.table({"key": np.concatenate(texts).view(np.int64), "n": learns.astype(np.int64)}).group_by(
            "key", use_threads=False).aggregate([("n", "sum"), ("n", "count")])
        yield from found.select(["key", "n_sum", "n_count"]).rename_columns(["key", "n", "used"]).to_batches()


def discounts(seen: list[int]) -> np.ndarray:
    """Katz's factor for each count from 0 to DISCOUNTED, given how many keys were
    seen once, twice, ... Where these do not allow Good-Turing estimates, half an
    occurrence is taken off instead."""
    n = [0, *seen]
    common = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    out = [1.0]
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common < 1 else 0.0
        out.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return np.array(out)


def discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return n * np.where(n <= DISCOUNTED, factors[np.minimum(n, DISCOUNTED)], 1.0)


def ids_of(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The place of each token among the sorted common words ``keys``; of others the hash, made negative."""
    other = (tokens | np.uint64(1 << 63)).view(np.int64)
    if not len(keys):
        return other
    at = np.minimum(np.searchsorted(keys, tokens), len(keys) - 1)
    return np.where(keys[at] == tokens, at, other)


def slots_of(before: np.ndarray, after: np.ndarray, frequent: np.ndarray, slots: int) -> np.ndarray:
    """The slot that counts each pair. ``frequent`` marks the common words whose pairs are spread."""
    first, second = before.view(np.uint64) * SPREAD[0], after.view(np.uint64) * SPREAD[1]
    spread = (before >= 0) & np.append(frequent, False)[np.maximum(before, -1)]
    mixed = np.where(after < 0, second, np.where(spread, first ^ second, first))
    return ((mixed >> np.uint64(32)) % np.uint64(slots)).astype(np.int64)


def packed(columns: list[np.ndarray]) -> bytes:
    """Columns of whole numbers, compressed. Bytes of equal weight stand together, so small numbers take little room."""
    planes = np.array(columns, dtype=np.int64).view(np.uint8).reshape(-1, 8).T
    return pa.compress(np.ascontiguousarray(planes), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    """The columns of ``size`` numbers that ``packed`` was given; always four."""
    planes = np.frombuffer(pa.decompress(data, 4 * 8 * size, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).reshape(4, size)


def changes(*columns: np.ndarray) -> np.ndarray:
    """True where a row of sorted columns differs from the one before it."""
    out = np.ones(len(columns[0]), dtype=bool)
    out[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return out


def batch_of(schema: pa.Schema, length: int, **columns) -> pa.RecordBatch:
    """A batch of ``length`` rows in which all other columns are null."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], type=f.type) if f.name in columns else pa.nulls(length, f.type) for f in schema], schema=schema)


def score_marked(texts: DataFrame) -> DataFrame:
    """Every row of ``texts`` (``doc_id, text, learns``) with its log10
    probability under a model of those rows whose ``learns`` is true: ``doc_id,
    learns, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are the words between white space, A-Z lower-cased, and one end per
    text; null and empty texts have the end alone. Repeated rows are scored, and
    counted, as often as they occur. ``n_known`` counts tokens that
    the training texts hold, and ``base_score`` is the probability under single-word counts plus one.
    With nothing to learn from, every token is unseen and both scores are 0.
    """
    spark = texts.sparkSession
    texts = texts.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce("learns", F.lit(False)).alias("learns"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    seen = Observation()
    sum_of = lambda value: F.coalesce(F.sum(value), F.lit(0))
    words = staged(texts.select("text", "learns").mapInArrow(word_counts, "key bigint, n bigint, used bigint").groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("used").alias("used")).observe(
        seen, sum_of("n").alias("total"), sum_of("used").alias("used"), sum_of((F.col("n") > 0).cast("long")).alias("distinct"),
        *(sum_of((F.col("n") == r).cast("long")).alias(name) for r, name in enumerate(SEEN, 1))), "word-counts")
    total, distinct, of_words = seen.get["total"], seen.get["distinct"], [seen.get[name] for name in SEEN]
    word_factors, slots = discounts(of_words), seen.get["used"] // TOKENS_AT_ONCE + 1
    left = 1 + sum((1 - word_factors[r]) * r * of_words[r - 1] for r in range(1, DISCOUNTED + 1))

    def chance(n: np.ndarray) -> np.ndarray:
        """The probability of words seen ``n`` times; of all unseen ones together for 0."""
        return np.where(n > 0, discounted(n, word_factors), left) / (total + 1)

    usual = words.where((F.col("n") > 0) & (F.col("n") * TABLE >= total)).select("key", "n").toArrow()
    keys, counts = usual.column("key").to_numpy().view(np.uint64), usual.column("n").to_numpy()
    common = spark.sparkContext.broadcast((np.sort(keys), counts[np.argsort(keys)]))

    parts_of_run = [("run", pa.int64()), ("size", pa.int32()), ("data", pa.binary())]
    described = f"texts array<struct<doc_id:{kind},learns:boolean,n_tokens:bigint,n_known:bigint,base:double>>"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each run, a row on its texts, and for each slot one with the pairs that it counts."""
        keys, counts = common.value
        frequent = counts * 8 * slots > total
        for number, (rows, texts) in enumerate(runs(batches), TaskContext.get().partitionId() << 32):
            sizes = np.array([len(t) for t in texts])
            after = ids_of(keys, np.concatenate(texts))
            before, doc = np.roll(after, 1), np.repeat(np.arange(len(texts)), sizes)
            n = np.append(counts, 0)[np.maximum(after, -1)]
            described = pa.StructArray.from_arrays(
                [rows.column("doc_id"), rows.column("learns"), pa.array(sizes), pa.array(np.bincount(doc, n > 0).astype(np.int64)),
                 pa.array(np.bincount(doc, np.log10(n + 1)))], ["doc_id", "learns", "n_tokens", "n_known", "base"])
            described = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), described)
            schema = pa.schema([("slot", pa.int32()), *parts_of_run, ("texts", described.type)])
            yield batch_of(schema, 1, slot=[number % slots], run=[number], texts=described)

            slot = slots_of(before, after, frequent, slots)
            order = np.lexsort((before, after, slot))
            slot, after, before, doc = slot[order], after[order], before[order], doc[order]
            first = np.flatnonzero(changes(slot, after, before, doc))
            times = np.diff(first, append=len(doc))
            slot, after, before, doc = slot[first], after[first], before[first], doc[first]
            doc = doc * 2 + rows.column("learns").to_numpy(zero_copy_only=False)[doc]
            for start, stop in pairwise([*np.flatnonzero(changes(slot)), len(slot)]):
                part = slice(start, stop)
                data = packed([np.diff(after[part], prepend=0), before[part], doc[part], times[part]])
                yield batch_of(schema, 1, slot=slot[start:start + 1], run=[number], size=[stop - start], data=[data])

    answers = [*parts_of_run, ("word", pa.int64()), ("doc", pa.int64()), ("times", pa.int64()),
               *((name, pa.int64()) for name in SEEN), ("covered", pa.float64())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts the pairs of a slot. Gives each run its pairs' counts, what the slot
        knows of the words before them, and which rare words' back-off weights a text needs."""
        numbers, parts = [], []
        for batch in batches:
            schema = pa.schema([*answers, batch.schema.field("texts")])
            heads = batch.filter(batch.column("texts").is_valid())
            yield batch_of(schema, len(heads), run=heads.column("run"), texts=heads.column("texts"))
            pairs = batch.filter(batch.column("data").is_valid())
            for run, size, data in zip(*(pairs.column(name).to_pylist() for name in ("run", "size", "data")), strict=True):
                numbers.append(run)
                parts.append(unpacked(data, size))
                parts[-1][0] = np.cumsum(parts[-1][0])
        if not parts:
            return
        edges = np.cumsum([0, *(part.shape[1] for part in parts)])
        after, before, doc, times = np.concatenate(parts, axis=1)
        del parts
        order = np.lexsort((before, after))
        words, histories, used = after[order], before[order], (times * (doc & 1))[order]
        new_pair, new_word = changes(words, histories), changes(words)
        pair_n = np.add.reduceat(used, np.flatnonzero(new_pair))
        word_n = np.add.reduceat(used, np.flatnonzero(new_word))[np.cumsum(new_word) - 1]
        word_n = np.where(words >= 0, np.append(common.value[1], 0)[np.maximum(words, -1)], word_n)

        counted = pair_n > 0
        n, p = pair_n[counted], chance(word_n[new_pair][counted])
        names, at = np.unique(histories[new_pair][counted], return_inverse=True)
        yield batch_of(schema, len(names), word=names, covered=np.bincount(at, p, len(names)),
                       **{name: np.bincount(at, n == r, len(names)).astype(np.int64) for r, name in enumerate(SEEN, 1)})

        n_pair, n_word = np.empty_like(after), np.empty_like(after)
        n_pair[order], n_word[order] = pair_n[np.cumsum(new_pair) - 1], word_n
        rare, unseen = after < 0, n_pair == 0
        for number, (start, stop) in zip(numbers, pairwise(edges), strict=True):
            part = start + np.argsort(doc[start:stop], kind="stable")
            text, backs_off = doc[part] >> 1, unseen[part]
            # A count above 0 is the pair's; otherwise the word before it is named, if it is common.
            value = np.where(backs_off, -1 - np.maximum(before[part], -1), n_pair[part])
            data = packed([np.diff(text * 2 + rare[part], prepend=0), times[part], value, np.where(rare[part] | backs_off, n_word[part], 0)])
            yield batch_of(schema, 1, run=[number], size=[stop - start], data=[data])
            asks = backs_off & (before[part] < 0)
            yield batch_of(schema, int(asks.sum()), run=np.full(asks.sum(), number), word=before[part][asks], doc=text[asks], times=times[part][asks])

    kinds = "run bigint, size int, data binary"
    found = Observation()
    given = staged(texts.mapInArrow(deal, f"slot int, {kinds}, {described}").repartitionById(slots, "slot").mapInArrow(
        count, f"{kinds}, word bigint, doc bigint, times bigint, {''.join(f'{name} bigint, ' for name in SEEN)}covered double, {described}").observe(
        found, *(sum_of(name).alias(name) for name in SEEN)), "pair-counts")
    factors = discounts([found.get[name] for name in SEEN])

    # What the pairs after a word leave free, over what single words have left beside them, is its back-off weight.
    # A text's sum below is taken over the counts of all words before; those of pairs that back off are given back here.
    free = 1 + sum((1 - float(factors[r])) * r * F.sum(SEEN[r - 1]) for r in range(1, DISCOUNTED + 1))
    weights = given.where("word is not null and doc is null").groupBy("word").agg(
        F.log10(free / F.greatest(1 - F.sum("covered"), F.lit(1e-300))).alias("weight"))
    usual = weights.where("word >= 0").toArrow()
    backoff = np.zeros(len(keys) + 1)
    backoff[usual.column("word").to_numpy()] = usual.column("weight").to_numpy()
    backoff = spark.sparkContext.broadcast(backoff)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the answers to each run add to its texts."""
        sums = {}
        for batch in batches:
            for run, size, data in zip(*(batch.column(name).to_pylist() for name in ("run", "size", "data")), strict=True):
                doc, times, value, n = unpacked(data, size)
                doc = np.cumsum(doc)
                doc, rare, seen = doc >> 1, doc & 1, value > 0
                # The last place of the weights is for words that are looked up elsewhere; it is 0.
                gain = np.where(seen, np.log10(discounted(np.maximum(value, 1), factors)),
                                np.log10(chance(n)) + backoff.value[np.where(seen, -1, -1 - value)])
                new = np.array([np.bincount(doc, times * part) for part in (rare * (n > 0), rare * np.log10(n + 1), gain)])
                old = sums.get(run, new[:, :0])
                if old.shape[1] < new.shape[1]:
                    old, new = new, old
                old[:, :new.shape[1]] += new
                sums[run] = old
        for run, (known, base, gain) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(known), run)), pa.array(np.arange(len(known))), pa.array(known.astype(np.int64)),
                                              pa.array(base), pa.array(gain)], names=["run", "doc", "n_known", "base", "gain"])

    added = given.where("data is not null").select("run", "size", "data").repartition(slots, "run").mapInArrow(
        add_up, "run bigint, doc bigint, n_known bigint, base double, gain double")
    looked_up = given.where("doc is not null").join(weights.where("word < 0"), "word").select(
        "run", "doc", (F.col("times") * F.col("weight")).alias("gain"))
    rows = given.where("texts is not null").select("run", F.posexplode("texts").alias("doc", "of")).select("run", F.col("doc").cast("long"), "of.*")
    return rows.unionByName(added, allowMissingColumns=True).unionByName(looked_up, allowMissingColumns=True).groupBy("run", "doc").agg(
        F.max("doc_id").alias("doc_id"), F.max("learns").alias("learns"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.sum("base").alias("base"), F.sum("gain").alias("gain")).select(
        "doc_id", "learns", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * log10(total + distinct + 1)).alias("base_score"), (F.col("gain") - F.col("base")).alias("score"))


def score(docs: DataFrame, learn: DataFrame) -> DataFrame:
    """``docs`` scored as in ``score_marked`` under a model of the separate texts in ``learn``."""
    texts = docs.select("doc_id", "text", F.lit(False).alias("learns")).unionByName(
        learn.select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text", F.lit(True).alias("learns")))
    return score_marked(texts).where(~F.col("learns")).drop("learns")


def lm_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from the
    documents that are not held out (one part of seven)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # Documents without an id are scored without learning from them.
    held_out = fold(F.col("doc_id"), 7) == 2
    return score_marked(docs.withColumn("learns", ~held_out)).select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), ~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
