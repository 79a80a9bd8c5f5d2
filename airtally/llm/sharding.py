"""Sharding that keeps linked documents together, by balanced label propagation.

Documents of one group (equal texts, unless another grouping is given) are
linked. In each round, every document asks for the open shard that holds most of
its group, and moves there as far as the shard has room. Parts of a small group that
sit in full shards, where the others cannot follow, ask for an open one too. Who may move is
drawn anew in each round. What is not linked, or found no room, fills the shards up, so their
row counts differ by one at most.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.common import ranked, staged
from airtally.sources.tables import read_table

SHARDS = 24


def unit(*columns: str | Column) -> Column:
    """A number from 0 to 1 drawn by hash."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def propagate(linked: DataFrame, room: int, shards: int = SHARDS) -> DataFrame:
    """``linked`` (``group, n_group, _pick``) with ``shard``, about ``room`` documents per shard at most.

    Ends once two rounds in a row bring no parts of groups together."""
    state = staged(linked.withColumn("shard", F.pmod("_pick", F.lit(shards)).cast("int")), "labels")
    every = linked.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    # Small groups move whole.
    small = F.col("n_group") * 100 <= room
    fewest, idle = None, 0
    for turn in count():
        # Written before it meets the documents, so that Spark can split the join where one group holds many of them.
        votes = staged(state.groupBy("group", "shard").agg(F.count("*").alias("votes")), "votes")
        parts = votes.count()
        idle = 0 if fewest is None or parts < fewest else idle + 1
        if idle == 2:
            break
        fewest = parts if fewest is None else min(parts, fewest)
        load = votes.groupBy("shard").agg(F.sum("votes").alias("held"))
        free = every.join(load, "shard", "left").select("shard", (F.lit(room) - F.coalesce("held", F.lit(0))).alias("free"))
        votes = votes.join(F.broadcast(free), "shard")
        best = (votes.where("free > 0").groupBy("group")
                .agg(F.max(F.struct("votes", (-F.col("shard")).alias("order"))).alias("best"))
                .select("group", F.col("best.votes").alias("most"), (-F.col("best.order")).alias("wish")))
        opened = free.where("free > 0").agg(F.sort_array(F.collect_list("shard")).alias("opened"))
        # A split group without an open shard of its own meets in any open one.
        meeting = F.get("opened", F.pmod(F.xxhash64("group", F.lit(turn)), F.greatest(F.size("opened"), F.lit(1))).cast("int"))
        full = F.col("free") <= 0
        asked = (state.join(votes, ["group", "shard"]).join(best, "group", "left").crossJoin(F.broadcast(opened))
                 .withColumn("wish", F.when(small & full & (F.col("votes") < F.col("n_group")), F.coalesce("wish", meeting))
                             .when((F.col("most") > F.col("votes")) | ((F.col("most") == F.col("votes")) & (full | (F.col("wish") < F.col("shard")))),
                                   F.col("wish"))).drop("votes", "most", "free", "opened"))
        asked = staged(asked, "wishes")
        if asked.where("wish is not null").isEmpty():
            break
        # A shard with less room than wishes takes that share of them: small groups whole, large ones in part.
        quota = (asked.where("wish is not null").groupBy("wish").agg(F.count("*").alias("asking"))
                 .join(free.withColumnRenamed("shard", "wish"), "wish").select("wish", (F.col("free") / F.col("asking")).alias("quota")))
        draw = F.when(small, unit("group", "wish", F.lit(turn))).otherwise(unit("_pick", "wish", F.lit(turn)))
        moves = F.coalesce(draw < F.col("quota"), F.lit(False))
        state = staged(asked.join(F.broadcast(quota), "wish", "left")
                       .withColumn("shard", F.when(moves, F.col("wish")).otherwise(F.col("shard"))).drop("wish", "quota"), "labels")
    return state


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every row of ``docs`` in a shard: ``doc_id, size, text_crc32, shard, slot``.

    Size is the text's bytes plus 8 (null texts: 8). Row counts of shards differ
    by one at most, and rows with equal texts share a shard as far as that allows; a
    group larger than a shard spreads over several. Null and empty texts form one
    group. ``slot`` numbers a shard's rows from 0. Reruns over the same rows agree. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"))
                  .withColumn("_pick", F.xxhash64("doc_id", "group")), "rows")
    total = rows.count()
    held = [total // shards + (i < total % shards) for i in range(shards)]
    groups = staged(rows.groupBy("group", "size", "text_crc32").agg(F.count("*").alias("n_group")).where("n_group > 1"), "groups")
    linked = propagate(rows.join(groups, ["group", "size", "text_crc32"]), held[-1], shards)
    settled = ranked(linked.drop("n_group"), ["shard"], ["doc_id"], "_place")
    room = F.get(F.array(*map(F.lit, held)), F.col("shard"))
    settled = staged(settled.withColumn("_stays", F.col("_place") < room).drop("_place"), "settled")
    taken = {r["shard"]: r["n"] for r in settled.where("_stays").groupBy("shard").agg(F.count("*").alias("n")).collect()}

    single = rows.join(groups, ["group", "size", "text_crc32"], "left_anti")
    loose = ranked(single.unionByName(settled.where("not _stays").drop("shard", "_stays")), [], ["doc_id"], "_place")
    borders, border = [], 0
    for i in range(shards):
        border += held[i] - taken.get(i, 0)
        borders.append(border)
    filled = loose.withColumn("_borders", F.array(*(F.lit(b).cast("long") for b in borders))).withColumn(
        "shard", F.expr("size(filter(_borders, b -> b <= _place))")).drop("_borders", "_place")
    placed = staged(settled.where("_stays").drop("_stays").unionByName(filled), "placed")
    return ranked(placed, ["shard"], ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts."""
    return sharded(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
