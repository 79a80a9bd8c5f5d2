"""Near-duplicate documents by b-bit MinHash.

Texts are compared as sets of word shingles. Each set gets MinHash minima; a
band of several minima in common makes two sets candidates. For the estimate
only the low bits of the minima are kept, packed into long integers: the share
of equal bit groups, corrected for chance collisions, estimates the
similarity of two sets from a few bit counts. What passes the estimate
(generously, see ``MARGIN``) is confirmed on the full sets.

Every group is reduced before anything is paired. Documents with equal sets
are one class with one representative. In each band group, all members are
first compared with one leader only; that joins most of a group of copies. While
this finds many links, members outside the group's main component meet another
leader from it. What can still be missing then are links between members in
different components. Those are looked up exactly: two sets this similar have one
of their rarest shingles in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.common import staged
from airtally.operators.lookup import sized_broadcast
from airtally.sources.tables import read_table

SHINGLE_WORDS = 5
# Two sets are linked from this many hundredths of similarity.
SIMILAR = 75
# 32 bands of 4 minima: sets of similarity 0.75 miss every band once in 190,000 times.
BANDS, ROWS = 32, 4
BITS = 2
# Sets are sent to every task while they take fewer bytes than this together, and joined beyond it.
SENT_BYTES = 64 << 20
# Up to this many ids are sent to the texts they pick; beyond it the texts are shuffled to them.
SENT_IDS = 1_000_000
# Estimates may fall short by this much: 5 standard deviations at similarity 0.75.
MARGIN = 0.23
# Further leaders are tried while at least one in so many of their pairs is a link.
LEADERS_PAY = 10
# How common shingles are is counted in this many slots (a power of two), one byte each when sent to tasks.
SLOTS = 1 << 22

_random = np.random.RandomState(5150)
BYTE_VALUES = _random.randint(0, 1 << 63, 256, dtype=np.uint64)
FACTORS = _random.randint(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * 2 + 1
STEP = np.uint64(0x9E3779B97F4A7C15)
STEPS = np.cumprod(np.full(1 << 12, STEP, dtype=np.uint64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word (bytes between ASCII white space, A-Z lower-cased)."""
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    begins = np.concatenate([[0], starts])
    place = np.arange(len(data)) - np.repeat(begins, np.diff(begins, append=len(data)))
    longest = int((ends - starts).max())
    steps = STEPS if longest <= len(STEPS) else np.cumprod(np.full(longest, STEP, dtype=np.uint64))
    values = np.where(inside, BYTE_VALUES[data] * steps[np.minimum(place, len(steps) - 1)], np.uint64(0))
    return _mixed(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))


def shingle_set(text: bytes | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes. Fewer words
    than a shingle form one shingle together; no words, none."""
    words = word_hashes(text or b"")
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    rolled = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        rolled = (rolled + words[i:len(words) - width + 1 + i]) * STEP
    return np.unique(_mixed(rolled + np.uint64(width)))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The MinHash minima of a non-empty set."""
    return np.array([(shingles * factor).min() for factor in FACTORS], dtype=np.uint64)


def packed(low: np.ndarray) -> np.ndarray:
    """The low bits of the minima, in long integers. Minima are small
    numbers, so their bits are mixed first."""
    kept = (_mixed(low) & np.uint64((1 << BITS) - 1)).reshape(-1, 64 // BITS)
    return (kept << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1, dtype=np.uint64).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b`` (a 128-bit digest of the set),
    ``bands`` (a key for each band) and ``bits`` (the packed low bits)."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("bands", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py())
                if not len(shingles):
                    rows.append((0, None, None, None, None))
                    continue
                low = minima(shingles)
                keys = np.zeros(BANDS, dtype=np.uint64)
                for column in low.reshape(BANDS, ROWS).T:
                    keys = _mixed((keys + column) * STEP)
                keys += np.arange(BANDS, dtype=np.uint64) * STEP
                digest = np.array([shingles.sum(), _mixed(shingles ^ STEP).sum()], dtype=np.uint64).view(np.int64)
                rows.append((len(shingles), *digest.tolist(), keys.view(np.int64), packed(low)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, type=f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, bits array<bigint>")


def estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets from their packed low bits: the share of equal
    bit groups, less what unequal minima share by chance."""
    count = BANDS * ROWS
    mask = F.lit(int("01" * 32, 2))
    unequal = F.lit(0)
    for i in range(count * BITS // 64):
        differs = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        unequal = unequal + F.bit_count(differs.bitwiseOR(F.shiftrightunsigned(differs, 1)).bitwiseAND(mask))
    chance = 2.0 ** -BITS
    return (1 - unequal / count - chance) / (1 - chance)


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b``) whose full shingle sets are similar enough.
    ``a`` should be the side with fewer distinct ids: its sets may be sent to all tasks."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [shingle_set(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made, pa.binary())], names=["doc_id", "shingles"])

    full = staged(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).join(sized_broadcast(ends, SENT_IDS), "doc_id", "left_semi")
                  .mapInArrow(sets, "doc_id bigint, shingles binary"), "shingle-sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("sa"), batch.column("sb")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= SIMILAR * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    few = full.join(pairs.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi").select(
        F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    size = few.agg(F.sum(F.octet_length("sa") + 16).alias("bytes")).first()["bytes"] or 0
    return (pairs.join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b")
            .join(F.broadcast(few) if size <= SENT_BYTES else few, "a")
            .select("a", "b", "sa", "sb").mapInArrow(compare, "a bigint, b bigint"))


def slots_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(65 - SLOTS.bit_length())).astype(np.int64)


def rarity(texts: DataFrame) -> np.ndarray:
    """For each slot of shingles, how many of the ``texts`` have one of them, on a
    logarithmic scale: 0 for one text at most, 8 more for each doubling."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [slots_of(shingle_set(t.as_py())) for t in batch.column("text")]
            found, n = np.unique(np.concatenate([*slots, np.empty(0, dtype=np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["slot", "n"])

    shared = (texts.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
              .where("n > 1").select(F.col("slot").cast("int"), F.ceil(8 * F.log2("n")).cast("short").alias("level")).toArrow())
    levels = np.zeros(SLOTS, dtype=np.uint8)
    levels[shared["slot"].to_numpy()] = np.minimum(shared["level"].to_numpy(), 255)
    return levels


def sharing_rare_shingles(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of ``members`` (``id, part, loose``) in different parts, one of them
    loose, that share one of their rarest shingles. No similar pair is missing.

    Order all shingles from rare to common. Similar sets of m and n shingles share at
    least s = 75 / 175 * (m + n); so the first one they share has s - 1 others behind
    it in both sets. The smaller set has it among its first seventh, the larger one
    among its first quarter. Shingles of one text alone are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary")).join(
        sized_broadcast(members.select("id"), SENT_IDS), "id", "left_semi")
    levels = docs.sparkSession.sparkContext.broadcast(rarity(texts))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                shingles = shingle_set(text.as_py())
                size = len(shingles)
                level = levels.value[slots_of(shingles)]
                order = np.lexsort((shingles, level))[:size * (100 - SIMILAR) // 100 + 1]
                place = np.flatnonzero(level[order])
                rows.append(np.stack([np.full(len(place), doc_id), shingles[order[place]].view(np.int64),
                                      np.full(len(place), size), place]))
            columns = np.concatenate([np.empty((4, 0), dtype=np.int64), *rows], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "shingle", "n", "place"])

    rare = staged(texts.mapInArrow(rarest, "id bigint, shingle bigint, n bigint, place bigint").join(members, "id"), "rare-shingles")
    x = rare.alias("x")
    y = rare.where(F.col("place") * (100 + SIMILAR) <= F.col("n") * (100 - SIMILAR)).alias("y")
    least = SIMILAR * (F.col("x.n") + F.col("y.n"))
    meet = ((F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") != F.col("y.part"))
            & (F.struct("x.n", "x.id") > F.struct("y.n", "y.id"))
            & ((F.col("x.n") - F.col("x.place")) * (100 + SIMILAR) >= least)
            & ((F.col("y.n") - F.col("y.place")) * (100 + SIMILAR) >= least))
    return (x.where("loose").join(y, meet).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
            .union(x.where("not loose").join(y.where("loose"), meet).select(F.col("y.id").alias("a"), F.col("x.id").alias("b"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """``id, component`` of every linked id: the smallest id reachable.

    Each round, an id takes the smallest component among its neighbours and
    then that component's own component, so long chains shorten by half or more.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        offered = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                   .agg(F.min("component").alias("offer")))
        taken = labels.join(offered, "id").select("id", F.col("component").alias("was"), F.least("component", "offer").alias("now"))
        jumps = labels.select(F.col("id").alias("now"), F.col("component").alias("next"))
        moved = staged(taken.join(jumps, "now", "left").select(
            "id", "was", F.least("now", F.coalesce("next", "now")).alias("component")), "labels")
        labels = moved.select("id", "component")
        if not moved.where("component < was").limit(1).count():
            return labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest doc_id reachable over links between
    similar documents, and ``kept`` is true for that document alone. Documents without
    words (also null texts) are linked with nothing. Documents without a doc_id are
    returned with a null component and kept. Repeated rows stay, with equal results.
    """
    signed = staged(signatures(docs), "signatures")
    words = signed.where("n_shingles > 0 and doc_id is not null")
    classes = words.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("id"))
    # One row per class and band; only bands with two classes or more matter.
    first = words.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi").dropDuplicates(["doc_id"])
    keys = first.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("lead")).where("n > 1").select("band", "lead")
    members = staged(keys.join(shared, "band"), "band-members")
    bits = staged(first.select(F.col("doc_id").alias("id"), "bits").join(members.select("id").distinct(), "id", "left_semi"), "low-bits")

    def likely(pairs: DataFrame) -> DataFrame:
        return (pairs.distinct().join(bits.select(F.col("id").alias("a"), F.col("bits").alias("x")), "a")
                .join(bits.select(F.col("id").alias("b"), F.col("bits").alias("y")), "b")
                .where(estimate(F.col("x"), F.col("y")) >= SIMILAR / 100 - MARGIN).select("a", "b"))

    tried = staged(likely(members.where("id <> lead").select(F.col("lead").alias("a"), F.col("id").alias("b"))), "pairs")
    links = staged(confirmed(tried, docs), "links")
    turn = 0
    while True:
        parts = components(links)
        # Members of a band group that lie in different components.
        placed = members.join(parts, "id", "left").select("band", "id", F.coalesce("component", "id").alias("part"))
        sizes = placed.groupBy("band", "part").agg(F.count("*").alias("n"), F.min_by("id", F.xxhash64("id", "band", F.lit(turn))).alias("lead"))
        main = (sizes.groupBy("band").agg(F.max(F.struct("n", "part", "lead")).alias("main"), F.count("*").alias("parts"))
                .where("parts > 1").select("band", F.col("main.part").alias("main"), F.col("main.lead").alias("lead")))
        apart = staged(placed.join(main, "band"), "open-bands")
        again = staged(likely(apart.where("part <> main").select(F.col("lead").alias("a"), F.col("id").alias("b")))
                       .join(tried, ["a", "b"], "left_anti"), "pairs")
        more = staged(confirmed(again, docs), "links")
        found = more.count()
        tried, links, turn = tried.union(again), links.union(more), turn + 1
        if LEADERS_PAY * found <= again.count():
            break

    loose = apart.groupBy("id", "part").agg(F.bool_or(F.col("part") != F.col("main")).alias("loose"))
    rest = likely(sharing_rare_shingles(docs, staged(loose, "apart")))
    more = staged(confirmed(staged(rest, "pairs"), docs), "links")
    if found or more.limit(1).count():
        parts = components(links.union(more))

    # Written before it meets the documents, so that Spark can split the join where one class holds many of them.
    placed = staged(classes.join(parts, "id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component_id")), "classes")
    out = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(placed, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
