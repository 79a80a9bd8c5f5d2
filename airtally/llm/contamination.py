"""Benchmark decontamination with a positional inverted index.

The passages to look for are windows of consecutive words of the benchmark
items. The corpus is counted first, to know how rare each benchmark word is.
Then the words that are among the rarest of a window are indexed: for each block of
documents and word, the list of places where it stands. A window can begin where the lists of its
rarest words, each shifted back by the word's offset in the window, meet. These
places are then read in the text and compared word by word. A large benchmark is
searched in parts.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.common import staged
from airtally.operators.lookup import sized_broadcast
from airtally.sources.tables import read_table

WINDOW_WORDS = 10
RAREST = 3
# Words near their place in a window count as a proximity match within this distance.
NEAR = 5
# Benchmark text of about this many bytes is searched at once: the driver and every task hold its windows.
PART_BYTES = 100_000_000
# Documents whose postings are kept together.
BLOCK = 500
# Up to this many ids of documents with places are sent to the texts; beyond it the texts are shuffled to them.
SENT_IDS = 1_000_000

# A-Z to lower case; digits, letters and all bytes of non-ASCII characters stay; the rest separates words.
SEPARATED = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(SEPARATED).split()


def windows_of(benchmark: DataFrame) -> dict[tuple[bytes, ...], set[str]]:
    """Each distinct window with the ids of its items."""
    found: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        words = words_of(bytes(text) if text is not None else None)
        for i in range(max(1, len(words) - WINDOW_WORDS + 1) if words and item is not None else 0):
            found[tuple(words[i:i + WINDOW_WORDS])].add(item)
    return found


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text's bytes, and its hash, which tells apart rows that share an id."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How often each of ``words`` occurs in all texts."""
    shipped = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, counts = shipped.value, Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(filter(wanted.__contains__, words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                         names=["word", "n"])

    rows = keyed(docs).select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in rows.collect()}


def postings(docs: DataFrame, words: dict[bytes, int]) -> DataFrame:
    """The positional inverted index of ``words`` (with their numbers), one row for
    each block of documents: the lists ``doc_id, text_hash, n_words``, the ``word``
    numbers that occur, the ``stop`` of each one's postings, and the postings
    themselves, each a document's number in the block, times 2^32, plus a position."""
    shipped = docs.sparkSession.sparkContext.broadcast(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shipped.value
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                block = batch.slice(start, BLOCK)
                sizes, found, places = [], [], []
                for row, text in enumerate(block.column("text")):
                    tokens = words_of(text.as_py())
                    sizes.append(len(tokens))
                    at = [i for i, w in enumerate(tokens) if w in numbers]
                    found += [numbers[tokens[i]] for i in at]
                    places += [row << 32 | i for i in at]
                order = np.argsort(np.array(found, dtype=np.int64), kind="stable")
                terms, counts = np.unique(np.array(found, dtype=np.int64), return_counts=True)
                lists = (block.column("doc_id"), block.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(terms),
                         pa.array(np.cumsum(counts), pa.int64()), pa.array(np.array(places, dtype=np.int64)[order]))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists],
                                                 names=["doc_id", "text_hash", "n_words", "word", "stop", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed(docs).mapInArrow(index, f"doc_id array<{kind}>, text_hash array<bigint>, n_words array<bigint>, "
                                         "word array<bigint>, stop array<bigint>, places array<bigint>")


def near(places: np.ndarray, wanted: np.ndarray, by: int) -> np.ndarray:
    """Whether one of the sorted ``places`` lies at most ``by`` from each wanted one."""
    at = np.searchsorted(places, wanted - by)
    return (at < len(places)) & (places[np.minimum(at, len(places) - 1)] <= wanted + by)


def hits(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The index of the documents, and what they hold of the benchmark: ``doc_id, text_hash``
    and the lists ``hit`` (word positions), ``items`` and ``near_items``."""
    windows = windows_of(benchmark)
    words = {w for window in windows for w in window}
    counts = word_frequencies(docs, words) if words else {}
    # Windows with a word that the corpus lacks cannot occur.
    possible = sorted(w for w in windows if all(x in counts for x in w))
    numbers: dict[bytes, int] = {}
    # By each window's rarest word: the window, the word's offset, and the next rarest with their distance from it.
    anchors: dict[int, list[tuple[int, int, list[tuple[int, int]]]]] = defaultdict(list)
    for k, window in enumerate(possible):
        first, *others = sorted(range(len(window)), key=lambda i: (counts[window[i]], i))[:RAREST]
        number = {i: numbers.setdefault(window[i], len(numbers)) for i in (first, *others)}
        anchors[number[first]].append((k, first, [(number[i], i - first) for i in others]))

    spark = docs.sparkSession
    index = staged(postings(docs, numbers), "postings")
    starts = spark.sparkContext.broadcast(dict(anchors))

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where the shifted postings of a window's rarest words meet, in each block."""
        for batch in batches:
            for row in range(len(batch)):
                words, stops, places = (batch.column(c)[row].values.to_numpy() for c in ("word", "stop", "places"))
                lists = dict(zip(words.tolist(), np.split(places, stops[:-1])))
                found: dict[int, set[tuple[int, int]]] = defaultdict(set)
                for word in lists.keys() & starts.value.keys():
                    own = lists[word]
                    for window, offset, others in starts.value[word]:
                        if not all(other in lists for other, _ in others):
                            continue
                        close, exact = np.ones(len(own), bool), np.ones(len(own), bool)
                        for other, by in others:
                            close &= near(lists[other], own + by, NEAR)
                            if not close.any():
                                break
                            exact &= near(lists[other], own + by, 0)
                        for place, whole in zip(own[close].tolist(), exact[close].tolist()):
                            found[place >> 32].add((window, (place & 0xFFFFFFFF) - offset if whole else -1))
                rows = pa.array(sorted(found), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[row].values.take(rows) for c in ("doc_id", "text_hash")),
                     pa.array([[{"window": w, "start": s} for w, s in sorted(found[r])] for r in sorted(found)],
                              pa.list_(pa.struct([("window", pa.int32()), ("start", pa.int32())])))], names=["doc_id", "text_hash", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    places = staged(index.select("doc_id", "text_hash", "word", "stop", "places").mapInArrow(
        intersect, f"doc_id {kind}, text_hash bigint, places array<struct<window:int,start:int>>").dropDuplicates(["doc_id", "text_hash"]), "places")

    shipped = spark.sparkContext.broadcast([(w, sorted(windows[w])) for w in possible])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("places")):
                tokens, hit, items, close = words_of(text.as_py()), set(), set(), set()
                for place in found.as_py():
                    window, owners = shipped.value[place["window"]]
                    close.update(owners)
                    start = place["start"]
                    if start >= 0 and tuple(tokens[start:start + len(window)]) == window:
                        hit.update(range(start, start + len(window)))
                        items.update(owners)
                rows.append((list(hit), list(items), list(close)))
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), *(pa.array(c, pa.list_(t)) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string())))],
                names=["doc_id", "text_hash", "hit", "items", "near_items"])

    # Only texts with places are read again and moved.
    same = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("d.text_hash") == F.col("p.text_hash"))
    texts = keyed(docs).alias("d").join(sized_broadcast(places.select("doc_id", "text_hash"), SENT_IDS).alias("p"), same, "left_semi")
    return index, texts.alias("d").join(places.alias("p"), same).select("d.doc_id", "d.text_hash", "d.text", "p.places").mapInArrow(
        verify, f"doc_id {kind}, text_hash bigint, hit array<bigint>, items array<string>, near_items array<string>")


def contamination(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """What of the benchmark each document holds: ``doc_id, n_words, n_hit,
    n_items, items_sha256, contaminated, n_near_items, text_hash``.

    A document's word is hit if it lies in an occurrence of a window: ten
    consecutive words of an item, or all words of a shorter one. Items are
    those with an occurring window, and ``items_sha256`` is the digest of their ids,
    sorted as text and joined by commas. ``n_near_items`` counts the items of
    which the rarest words of a window occur close to their places (proximity matches; exact ones included).
    ``text_hash`` (Spark's xxhash64 of the text) tells rows with the same doc_id apart.

    Null and empty texts have no words. Items without words or id are ignored.
    Repeated documents are returned as often as they come.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    index, found = None, None
    for part in range(parts):
        index, more = hits(docs, benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part))
        found = more if found is None else found.unionByName(more)
    # A document's hits in several parts, and in repeated rows, count once.
    union = lambda name: F.array_distinct(F.flatten(F.collect_set(name))).alias(name)
    held = staged(found.groupBy("doc_id", "text_hash").agg(union("hit"), union("items"), union("near_items")), "hits").select(
        "doc_id", "text_hash", F.size("hit").alias("n_hit"), F.size("items").alias("n_items"),
        F.array_join(F.array_sort("items"), ",").alias("items"), F.size("near_items").alias("n_near_items"))
    every = index.select(F.inline(F.arrays_zip("doc_id", "text_hash", "n_words")))
    same = F.col("i.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("i.text_hash") == F.col("c.text_hash"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return every.alias("i").join(held.alias("c"), same, "left").select(
        "i.doc_id", "i.n_words", count("n_hit").alias("n_hit"), count("n_items").alias("n_items"),
        F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"),
        (count("n_hit") > 0).alias("contaminated"), count("n_near_items").alias("n_near_items"), "i.text_hash")


def benchmark_contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document holds of the benchmark."""
    return contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
