"""Phrases whose words belong together, mined by prefix-free parsing.

The word sequence of each text is cut where two neighbouring words hash to a
trigger. Neighbouring chunks overlap by these two words, so every phrase of up to three
words lies within a chunk, and passages that repeat are cut alike wherever they stand. The distinct
chunks form a dictionary with their frequencies. Phrases are counted inside the
dictionary's chunks, each weighed by its frequency; what lies wholly in an overlap counts
for the earlier chunk alone.

Phrases are counted by length. A phrase is at most as frequent as the shorter ones
inside it, so each length leaves a sieve of its frequent phrases for the next: a bitmap of
fixed size. A sieve only saves work; a phrase that passes it wrongly is counted and then dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.llm.common import staged
from airtally.sources.tables import read_table

# Word sequences are cut at 1 of this many places.
CHUNK_WORDS = 32
OVERLAP = 2
# A to Z become lower case, tabs become spaces, and what ends a piece becomes a line feed.
TABLE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
END = b"\n"
# Bits of a sieve: 16 MB, whatever the data.
SIEVE_BITS = 27
# Words counted together before their counts leave a task.
WORDS_AT_ONCE = 1_000_000


def chunks_of(text: bytes, chunk_words: int) -> list[tuple[str, bool]]:
    """The chunks of a text, with a line feed for each end of a piece, and whether each begins with an overlap."""
    words: list[bytes] = []
    for piece in text.translate(TABLE).split(END):
        if found := piece.split(b" "):
            words += filter(None, found)
            words.append(END)
    cuts = [i for i, (a, b) in enumerate(zip(words, words[1:])) if not crc32(b, crc32(a)) % chunk_words]
    starts = [0, *(i for i in cuts if i)]
    stops = [*(i + OVERLAP for i in starts[1:]), len(words)]
    return [(b" ".join(words[a:b]).decode("utf-8", "replace"), a > 0) for a, b in zip(starts, stops) if b > a]


def dictionary_of(docs: DataFrame, chunk_words: int) -> DataFrame:
    """The distinct chunks of all texts: ``lang, chunk, inside, n``."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chunks_of(text or b"", chunk_words) for text in batch.column("text").to_pylist()]
            chunks = [c for own in found for c in own]
            langs = batch.column("lang").take(pa.array(np.repeat(np.arange(len(found)), [len(own) for own in found])))
            yield pa.RecordBatch.from_arrays([langs, pa.array([c for c, _ in chunks], pa.string()), pa.array([i for _, i in chunks], pa.bool_())],
                                             names=["lang", "chunk", "inside"])

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(parse, "lang string, chunk string, inside boolean").groupBy("lang", "chunk", "inside").agg(F.count("*").alias("n"))


def slots(phrases: pa.Array, bits: int) -> np.ndarray:
    """Each phrase's place in a sieve."""
    return np.fromiter((crc32(p) >> (32 - bits) for p in phrases.cast(pa.binary()).to_pylist()), np.int64, len(phrases))


def passes(sieve: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the sieve has these slots."""
    return (sieve[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def sieve_of(frequent: DataFrame, bits: int) -> np.ndarray:
    """The bitmap of the phrases in ``frequent``."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(slots(batch.column("phrase"), bits))], names=["slot"])

    # At most one row for each 64 bits reaches the driver.
    cells = frequent.select("phrase").mapInArrow(place, "slot bigint").groupBy(F.shiftright("slot", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")).toArrow()
    sieve = np.zeros(1 << bits - 6, dtype=np.int64)
    sieve[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return sieve.view(np.uint8)


def counts_of(dictionary: DataFrame, size: int, sieve: np.ndarray | None) -> DataFrame:
    """How often each phrase of ``size`` words occurs: ``lang, phrase, n``.
    Phrases that hold a shorter one outside the ``sieve`` are left out."""
    shipped = dictionary.sparkSession.sparkContext.broadcast(sieve)
    bits = 0 if sieve is None else len(sieve).bit_length() + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0
        for batch in batches:
            held.append(batch)
            words += batch.num_rows * CHUNK_WORDS
            if words >= WORDS_AT_ONCE:
                yield from summed(held)
                held, words = [], 0
        if held:
            yield from summed(held)

    def summed(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        chunks = pa.Table.from_batches(held).combine_chunks()
        split = pc.split_pattern(chunks["chunk"].combine_chunks(), " ")
        coded = split.flatten().dictionary_encode()
        words, ids = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        lengths = pc.list_value_length(split).to_numpy()
        of = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        end = pc.index(words, "\n").as_py()
        # A phrase may start where it stays within its chunk and its piece, and reaches beyond an overlap.
        last = len(ids) - size + 1
        if last <= 0:
            return []
        starts = (of[:last] == of[size - 1:]) & ~(chunks["inside"].to_numpy()[of[:last]] & (place[:last] + size <= OVERLAP))
        for i in range(size):
            starts &= ids[i:last + i] != end
        at = np.flatnonzero(starts)
        if shipped.value is not None:
            # Of each distinct shorter phrase it is asked once whether it passes.
            shorter, back = distinct(ids, np.concatenate([at, at + 1]), size - 1, len(words))
            good = passes(shipped.value, slots(joined(words, ids, shorter, size - 1), bits))[back]
            at = at[good[:len(at)] & good[len(at):]]
        first, back = distinct(ids, at, size, len(words), langs := chunks["lang"].combine_chunks().dictionary_encode().indices.to_numpy()[of])
        total = np.bincount(back, chunks["n"].to_numpy()[of[at]], len(first)).astype(np.int64)
        return pa.table([chunks["lang"].take(pa.array(of[first])), joined(words, ids, first, size), pa.array(total)], names=["lang", "phrase", "n"]).to_batches()

    return dictionary.mapInArrow(count, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def distinct(ids: np.ndarray, at: np.ndarray, size: int, words: int, groups: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct phrase of those that start ``at`` first stands, and which one each of them is."""
    back = np.zeros(len(at), np.int64) if groups is None else groups[at].astype(np.int64)
    first = np.arange(len(at))
    for i in range(size):
        _, first, back = np.unique(back * words + ids[at + i], return_index=True, return_inverse=True)
    return at[first], back


def joined(words: pa.Array, ids: np.ndarray, at: np.ndarray, size: int) -> pa.Array:
    """The phrases of ``size`` words that start ``at``."""
    return pc.binary_join_element_wise(*(words.take(pa.array(ids[at + i])) for i in range(size)), " ")


def collocations(docs: DataFrame, longest: int = 3, fewest: int = 10, covered_percent: int = 50, top: int = 2000,
                 chunk_words: int = CHUNK_WORDS, sieve_bits: int = SIEVE_BITS) -> DataFrame:
    """The phrases of 2 to ``longest`` words in ``docs`` (``text, lang``) that hold
    together best, for each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase occurs ``a`` times (at least ``fewest``). It is cut in two where its parts,
    occurring ``l`` and ``r`` times, explain it best; its score is a million times
    ``a * a / (l * r)``, rounded down. A phrase of which a longer one covers at least
    ``covered_percent`` in a hundred is left out. ``n`` counts the language's words.
    Phrases do not cross punctuation or line ends. Null texts count as empty, a null
    language as ``und``; repeated rows count as often as they come. The ``top`` phrases of
    each language are returned by falling score, then falling ``a``, then phrase.
    """
    if longest > OVERLAP + 1:
        raise ValueError(f"phrases of over {OVERLAP + 1} words need a wider overlap")
    dictionary = staged(dictionary_of(docs, chunk_words), "chunks")
    words = staged(counts_of(dictionary, 1, None), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    tables = [words.where(F.col("n") >= fewest)]
    for size in range(2, longest + 1):
        tables.append(staged(counts_of(dictionary, size, sieve_of(tables[-1], sieve_bits)).where(F.col("n") >= fewest), "phrases"))
    parts = tables[0]
    for table in tables[1:]:
        parts = parts.unionByName(table)
    parts = staged(parts.withColumn("words", F.split("phrase", " ")), "parts")
    candidates = parts.where(F.size("words") > 1)

    spans = F.expr("""flatten(transform(sequence(2, size(words) - 1), k ->
        transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))""")
    longer = candidates.where(F.size("words") > 2).select("lang", F.explode(spans).alias("phrase"), F.col("n").alias("longer"))
    covers = staged(longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), "covers")
    kept = candidates.join(covers, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("n")))

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("head"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("tail"))
    for side, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Exact up to counts of 10^13.
    wide = {c: F.col(c).cast("decimal(13,0)") for c in "alr"}
    scored = cuts.select("*", (wide["a"] * wide["a"] * F.lit(1000000).cast("decimal(7,0)")).alias("over"), (wide["l"] * wide["r"]).alias("under")).withColumn(
        "score", F.expr("over div under"))
    best = staged(scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")), "scores")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of every language among the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
