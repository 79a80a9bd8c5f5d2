"""The corpus pipeline: from raw documents to shards of training text.

Each stage takes the documents its predecessor kept and decides on all of
them. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.llm.common import staged
from airtally.llm.contamination import contamination
from airtally.llm.mixing import with_copies
from airtally.llm.near_duplicates import near_duplicates
from airtally.llm.sharding import sharded
from airtally.llm.toxicity import toxicity_of, train
from airtally.sources.tables import read_table

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that a classifier trained on the labelled ones finds toxic.
    Null texts count as empty; repeated rows are judged alike."""
    model = train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity_of(spark, model, F.col("text")) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id.
    Documents without words or without a doc_id stay, and so do rows that repeat a doc_id that stays."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that hold passages of the benchmark, with or without a doc_id.
    Null texts hold none; repeated rows are judged alike."""
    found = contamination(docs, read_table(spark, data_dir, "benchmark")).where("contaminated").select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).alias("found")
    same = F.col("docs.doc_id").eqNullSafe(F.col("found.id")) & (F.xxhash64("docs.text") == F.col("found.hash"))
    return docs.alias("docs").join(found, same, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it. Rows repeated in full are taken alike."""
    key = ["doc_id", "source", "text_hash"]
    copies = (with_copies(docs).groupBy(*key).agg(F.max("copies").alias("copies"))
              .where("copies > 0").select(F.struct(*key).alias("wanted"), "copies"))
    # The document travels as one column, so that its own columns may have any name.
    whole = docs.select(F.struct("*").alias("doc"), F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias("key"))
    return (whole.join(copies, F.col("key").eqNullSafe(F.col("wanted")))
            .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its ``shard`` and its ``slot`` there (columns of these names are
    replaced). Null texts count as empty; each of several copies has a slot of its own."""
    def numbered(rows: DataFrame, *key: Column) -> DataFrame:
        made = rows.withColumn("key", F.struct(*key))
        return made.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0))))

    text = F.coalesce("doc.text", F.lit("")).cast("binary")
    whole = numbered(docs.drop("shard", "slot").select(F.struct("*").alias("doc")), F.col("doc.doc_id"), F.crc32(text)).alias("whole")
    places = numbered(sharded(docs).select("doc_id", "text_crc32", "shard", "slot"), F.col("doc_id"), F.col("text_crc32")).alias("places")
    same = F.col("whole.key").eqNullSafe(F.col("places.key")) & (F.col("whole.copy") == F.col("places.copy"))
    return whole.join(places, same).select("doc.*", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
