"""Token frequencies over free text.

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed; case and punctuation are kept. Texts are split
JVM-side and exploded, and the count combines map-side, so a very common token
costs one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.session import fresh_dir
from airtally.sinks.delivery import deliver_table
from airtally.sinks.text import key_value_line, write_lines
from airtally.sources.tables import read_table

# The separators of a whitespace tokenizer: space, tab, LF, CR, FF.
SEPARATORS = r"[ \t\n\r\f]+"


def tokenize(df: DataFrame, column: str = "text", name: str = "word") -> DataFrame:
    """One row per token of ``column``; null text gives no rows."""
    return (df.select(column)
            .select(F.explode(F.split(F.col(column), SEPARATORS, -1)).alias(name))
            .where(F.col(name) != ""))


def word_count(df: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of every distinct token over all rows."""
    return tokenize(df, column).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def write_word_count(counts: DataFrame, path: str) -> None:
    """``word<TAB>occurrences`` lines."""
    write_lines(counts.select(key_value_line(F.col("word"), F.col("occurrences")).alias("line")),
                path)


def word_count_job(spark, data_dir):
    """Word counts, also written as ``word<TAB>occurrences`` lines. The
    vocabulary grows with the texts, so it is kept as a table."""
    counts = deliver_table(spark, word_count(read_table(spark, data_dir, "documents")), "word-count")
    write_word_count(counts, fresh_dir(spark, "word-count-lines"))
    return counts


WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word"""
