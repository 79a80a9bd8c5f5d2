"""Removal of line passages that repeat across documents.

Each text's lines are grouped into chunks whose borders depend only on the
lines around them, so a passage is cut alike in every document that holds it.
Besides, the shortest runs of lines that reach 50 words are taken from and up to every line;
together they cover every repeated passage of that length.
Chunks of several lines, single long lines and runs that occur more than once are
removed everywhere but at their first place, after their bytes have been compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.common import WORD, staged
from airtally.sources.tables import read_table

# A chunk ends after 1 of this many lines on average.
LINES = 3
# A line with this many words is a chunk of its own, and runs of lines reach as many.
LONG_LINE_WORDS = 50
# Chunks of fewer characters are too ordinary to count as copied.
FEWEST_CHARS = 40


def with_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, lines, chunks``: for each chunk and run, the number of lines before it and up to its end."""
    # inline() makes these lists once for each text; a lambda below would
    # otherwise split the text again for every line.
    marked = docs.select("doc_id", F.inline(F.array(F.struct(
        F.split("text", "\n", -1).alias("lines"),
        F.transform(F.split("text", "\n", -1), lambda line: F.struct(
            F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(WORD)).alias("words"))).alias("marks")))))
    # The rolling hash covers a line and the one before it.
    ends = F.expr(f"""filter(sequence(1, size(marks)), i -> i = size(marks)
        OR marks[i - 1].words >= {LONG_LINE_WORDS} OR marks[i].words >= {LONG_LINE_WORDS}
        OR pmod(xxhash64(if(i > 1, marks[i - 2].hash, 0), marks[i - 1].hash), {LINES}) = 0)""")
    # Blank lines reach nothing, so a run lies within as many of the others as it has words.
    cut = marked.select("doc_id", F.inline(F.array(F.struct("lines", ends.alias("ends"), F.expr(
        "filter(transform(marks, (m, i) -> struct(i AS line, m.words AS words)), m -> m.words > 0)").alias("full")))))
    chunks = F.expr("transform(ends, (e, i) -> struct(if(i > 0, ends[i - 1], 0) AS start, e AS stop))")

    def runs(near: str) -> Column:
        """From each line that is not long over the lines ``near``, nearest first."""
        return F.expr(f"""filter(transform(filter(transform(full, (m, i) -> struct(i, m.words)), m -> m.words < {LONG_LINE_WORDS}),
            m -> aggregate({near}, struct(0 AS words, full[m.i].line AS start, full[m.i].line + 1 AS stop),
                (r, x) -> if(r.words >= {LONG_LINE_WORDS}, r,
                    struct(r.words + x.words AS words, least(r.start, x.line) AS start, greatest(r.stop, x.line + 1) AS stop)))),
            r -> r.words >= {LONG_LINE_WORDS})""")

    found = F.concat(runs(f"slice(full, m.i + 1, {LONG_LINE_WORDS})"),
                     runs(f"reverse(slice(full, greatest(m.i + 2 - {LONG_LINE_WORDS}, 1), least(m.i + 1, {LONG_LINE_WORDS})))"))
    return cut.select("doc_id", "lines", F.concat(chunks, F.transform(found, lambda r: F.struct(
        r["start"].alias("start"), r["stop"].alias("stop")))).alias("chunks"))


def chunk_rows(chunked: DataFrame, chunks: str) -> DataFrame:
    """One row for each of the ``chunks`` that count: ``doc_id, start, stop, passage``."""
    rows = chunked.select("doc_id", "lines", F.explode(chunks).alias("c"))
    own = rows.withColumn("own", F.expr("slice(lines, c.start + 1, c.stop - c.start)"))
    return (own.select("doc_id", "c.start", "c.stop", F.array_join("own", "\n").alias("passage"))
            .where((F.length("passage") >= FEWEST_CHARS)
                   & ((F.col("stop") - F.col("start") > 1)
                      | (F.regexp_count("passage", F.lit(WORD)) >= LONG_LINE_WORDS))))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_lines, n_removed``: every text without the passages
    that stand earlier in the corpus (a smaller doc_id, or further up in the same text).

    Null texts stay null with 0 lines; a text that only repeats others becomes
    empty. Rows that share a doc_id and a text count as one document. Rows
    without a doc_id are returned unchanged. Other columns are ignored.
    """
    own = docs.select("doc_id", "text")
    texts = own.where("doc_id is not null and text is not null")
    hashed = staged(with_chunks(texts).transform(lambda d: chunk_rows(d, "chunks"))
                    .select("doc_id", "start", "stop", F.xxhash64("passage").alias("hash")).distinct(), "chunk-hashes")
    # Equal hashes are only a hint; the passages themselves are compared below.
    repeated = hashed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    suspects = hashed.join(repeated, "hash").groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("found"))
    passages = staged(with_lines(texts).join(suspects, "doc_id").transform(lambda d: chunk_rows(d, "found")).distinct(), "passages")
    first = passages.groupBy("passage").agg(F.min(F.struct("doc_id", "start", "stop")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # A run may overlap its own first place, which stays whole.
    extra = (passages.join(first, "passage").where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") >= F.col("first.stop")))
             .groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("gone")))
    kept = F.expr("filter(lines, (l, i) -> NOT exists(gone, g -> i >= g.start AND i < g.stop))")
    lines = F.coalesce(F.size("lines"), F.lit(0))
    return (with_lines(own).join(extra, "doc_id", "left").withColumn("kept", F.when(F.col("gone").isNotNull(), kept).otherwise(F.col("lines")))
            .select("doc_id", F.array_join("kept", "\n").alias("text"),
                    F.when(F.col("text").isNull(), 0).otherwise(lines).cast("long").alias("n_lines"),
                    F.when(F.col("gone").isNull(), 0).otherwise(lines - F.size("kept")).cast("long").alias("n_removed")))


def with_lines(docs: DataFrame) -> DataFrame:
    return docs.withColumn("lines", F.split("text", "\n", -1))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated passages."""
    return without_repeated_passages(read_table(spark, data_dir, "documents"))
