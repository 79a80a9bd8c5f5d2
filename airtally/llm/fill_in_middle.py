"""Documents rearranged for fill-in-the-middle training.

A text is a row of units: runs of ASCII letters, and single other characters. A
regular expression made for each text takes a given number of units as its
prefix, a given number as its middle, and the rest as its suffix, all in one match.
The counted groups are possessive: the engine neither backtracks nor recurses, however long the text.

The marks ``<P>``, ``<S>`` and ``<M>`` stand before prefix, suffix and middle. Texts that
hold a mark stay as they are, so that the original can always be rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.sources.tables import read_table

UNIT = "[A-Za-z]+|[^A-Za-z]"
MARK = "<[PSM]>"


def draw(seed: int, doc_id: Column, number: int) -> Column:
    """A number from 0 to 2^32 - 1 that depends on the seed and the id (null: as an empty text) alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def rearranged(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Every text of ``docs`` with about ``percent`` in a hundred rearranged:
    ``doc_id, text, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts units. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle; ``suffix_first_percent`` of the rearranged) or ``plain``, where
    ``output`` is the text and the lengths are null. Null texts count as empty.
    Equal ids are cut by the same draws. Other columns are ignored.
    """
    cuts = [F.pmod(draw(seed, F.col("doc_id"), i), F.col("n") + 1) for i in (0, 1)]
    whole = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", whole.alias("text"), F.regexp_count(whole, F.lit(UNIT)).cast("long").alias("n"))
    formed = counted.select(
        "*", F.least(*cuts).alias("start"), F.greatest(*cuts).alias("stop"),
        F.when((F.col("text") == "") | F.col("text").rlike(MARK) | (draw(seed, F.col("doc_id"), 2) % 100 >= percent), "plain")
        .when(draw(seed, F.col("doc_id"), 3) % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    units = lambda number: F.concat(F.lit("((?:[A-Za-z]++|[^A-Za-z]){"), number.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit("(?s)^"), units(F.col("start")), units(F.col("stop") - F.col("start")), F.lit("(.*)"))
    order = F.when(F.col("form") == "spm", "<S>$3<P>$1<M>$2").otherwise("<P>$1<S>$3<M>$2")
    made = formed.withColumn("output", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order)))
    # Where the marks stand gives the lengths.
    prefix, suffix, middle = (F.instr("output", mark) for mark in ("<P>", "<S>", "<M>"))
    return made.select(
        "doc_id", "text", "n", "form",
        F.when(F.col("form") != "plain", F.when(F.col("form") == "spm", middle).otherwise(suffix) - prefix - 3).cast("long").alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.char_length("output") - middle - 2).cast("long").alias("middle_chars"), "output")


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearranged`` made an output of."""
    parts = "(?s)^<{}>(.*)<{}>(.*)<M>(.*)"
    return (F.when(form == "psm", F.regexp_replace(output, parts.format("P", "S"), "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, parts.format("S", "P"), "$2$3$1")).otherwise(output))


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged, with the digests of the outputs and of the texts rebuilt from them."""
    made = rearranged(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
