"""Document fingerprints from content-defined chunks.

A gear hash over the last 16 bytes chooses where a text is cut, so equal
passages are cut alike wherever they stand. Cuts are normalised: rare below
the usual chunk size and frequent above it, which keeps sizes close together.
A fingerprint is the set of chunk digests, each with its chunk's length; the
lengths of shared chunks measure how much of one text another contains.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.sources.tables import read_table

# Bytes: no cut below SMALLEST, a cut at 1 of 32 places below USUAL and at 1 of 8 above, always at LARGEST.
SMALLEST, USUAL, LARGEST = 8, 24, 96
RARE, FREQUENT = 1 << 27, 1 << 29

_random = np.random.RandomState(20240229)
GEAR = _random.randint(0, 1 << 32, 256, dtype=np.uint64).astype(np.uint32)
BYTE_VALUES = _random.randint(0, 1 << 63, 256, dtype=np.uint64)
POWERS = np.cumprod(np.full(LARGEST, 0x9E3779B97F4A7C15, dtype=np.uint64))

# Text bytes aimed at in one range of neighbouring documents.
RANGE_BYTES = 16 << 20


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Offsets at which the chunks of ``data`` (bytes, not empty) begin."""
    rolling = GEAR[data]
    for step in (1, 2, 4, 8):
        wider = rolling.copy()
        wider[step:] += rolling[:-step] << np.uint32(step)
        rolling = wider
    places = np.flatnonzero(rolling < FREQUENT)
    starts, start = [0], 0
    for place, rare in zip((places + 1).tolist(), (rolling[places] < RARE).tolist()):
        while place - start > LARGEST:
            start += LARGEST
            starts.append(start)
        size = place - start
        if size >= USUAL or rare and size >= SMALLEST:
            start = place
            starts.append(start)
    end = len(data)
    while end - start > LARGEST:
        start += LARGEST
        starts.append(start)
    if start == end:
        starts.pop()
    return np.array(starts)


def chunk_set(text: str) -> np.ndarray:
    """The distinct chunks of a text, sorted: a 40-bit digest and the length in bytes (8 bits) each."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    starts = chunk_starts(data)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    mixed = np.add.reduceat(BYTE_VALUES[data] * POWERS[place], starts)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique((mixed >> np.uint64(24) << np.uint64(8)) | lengths.astype(np.uint64))


def as_text(chunks: np.ndarray) -> str:
    """A chunk set as a string: base64 of 6 bytes a chunk."""
    return base64.b64encode(chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    """The chunk set that ``as_text`` wrote."""
    raw = np.frombuffer(base64.b64decode(fingerprint), dtype=np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def containment(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    """Share of ``a`` that ``b`` contains, and of ``b`` that ``a`` contains, by length; an empty text is contained in any."""
    size = [float((x & np.uint64(255)).sum()) for x in (a, b)]
    shared = float((np.intersect1d(a, b, assume_unique=True) & np.uint64(255)).sum())
    return (shared / size[0] if size[0] else 1.0), (shared / size[1] if size[1] else 1.0)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The smaller of both containments: 1 if each text holds the other's chunks, 0 if they share none."""
    return min(containment(a, b))


def with_next(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``doc_id, text`` laid out so that each partition holds neighbours by
    ``doc_id``, in order, then the document that follows its last one
    (``_guest`` true; after the last document comes the first).

    The texts are shuffled once. Rows without a doc_id come first; equal ids are ordered by text.
    """
    size = docs.agg(F.sum(F.octet_length("text") + F.lit(8)).alias("b")).first()["b"] or 0
    ranges = max(1, -(-int(size) // range_bytes))
    marks = [i / ranges for i in range(1, ranges)]
    cuts = np.array(sorted(set(docs.agg(F.percentile_approx("doc_id", marks, 10 * ranges + 1000)).first()[0] or []))
                    if marks else [], dtype=np.int64)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(cuts, ids.fillna(0).astype("int64"), "right")))

    placed = docs.select("doc_id", "text", range_of("doc_id").alias("_range"))
    # One row for each range: its first document also goes to the range before it.
    firsts = sorted(docs.select("doc_id", range_of("doc_id").alias("_range")).groupBy("_range")
                    .agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("set"), "doc_id")).alias("first"))
                    .select("_range", "first.doc_id").collect())
    hosts = docs.sparkSession.createDataFrame([(r[0], r[1], firsts[i - 1][0]) for i, r in enumerate(firsts)],
                                              "_of int, _first bigint, _host int")
    guests = placed.join(F.broadcast(hosts), (F.col("_range") == F.col("_of")) & F.col("doc_id").eqNullSafe(F.col("_first")))
    both = (placed.withColumn("_guest", F.lit(False))
            .unionByName(guests.select("doc_id", "text", F.col("_host").alias("_range"), F.lit(True).alias("_guest"))))
    return both.repartitionById(len(cuts) + 1, F.col("_range")).sortWithinPartitions("_guest", "doc_id", "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy whose last quarter
    (rounded down, in code points) is replaced by the start of the next
    document, with the likeness of the text to its edited copy and to the next text.

    A null text counts as empty. Two empty texts have likeness 1, an empty and
    another text 0. Other columns of ``docs`` are ignored.
    """
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            out = []
            for doc_id, text, guest in zip(frame["doc_id"], frame["text"], frame["_guest"]):
                if held is not None and held[3]:
                    break  # rows after the first guest are equal ids' repeats
                text = text or ""
                chunks = chunk_set(text)
                if held is not None:
                    out.append(row(held, text, chunks))
                held = (doc_id, text, chunks, guest)
            yield pd.DataFrame(out, columns=columns)

    def row(held: tuple, after: str, after_chunks: np.ndarray) -> tuple:
        doc_id, text, chunks, _ = held
        n = len(text)
        edited = text[:n - n // 4] + after[:n // 4]
        edited_chunks = chunk_set(edited)
        return (None if pd.isna(doc_id) else int(doc_id), n, hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                as_text(chunks), as_text(edited_chunks), likeness(chunks, edited_chunks), likeness(chunks, after_chunks))

    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return with_next(docs).select("doc_id", "text", "_guest").mapInPandas(
        compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return compare_with_edits(read_table(spark, data_dir, "documents").select("doc_id", "text"))
