"""Iterative graph algorithms as DataFrame jobs.

Each iteration joins the current node state with the edge table and
aggregates. The state is then written as a Parquet table into the session's
shared checkpoint folder and read back: that cuts the lineage (a lost
executor recomputes one step), keeps planning time flat, and gives the
optimizer the true size of the state (a checkpointed plan inherits size
estimates that multiply across joins and grow without bound). The
convergence test is a cheap read of the written state. Only scalars (a
change measure, a count) reach the driver.

Node state tables hold one row per airport, a number bounded by the code
space and measured before use, so they are broadcast into the edge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.session import fresh_dir

# Node tables up to this many rows are broadcast into edge joins.
BROADCAST_NODES = 1_000_000


def _step(df: DataFrame) -> DataFrame:
    """Write a step's state to a new folder in the shared checkpoint folder
    and continue from the written table."""
    spark = df.sparkSession
    path = fresh_dir(spark, "graph-step")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _small(df: DataFrame, n: int) -> DataFrame:
    return F.broadcast(df) if n <= BROADCAST_NODES else df


def pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-8,
             max_iter: int = 2000, src: str = "src", dst: str = "dst",
             weight: str = "w", steps_per_job: int = 10) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread
    uniformly: ``airport, pagerank`` summing to 1.

    Because the teleport and the dangling redistribution are both uniform,
    the answer is the normalised fixed point of the dangling-free iteration
    ``x = (1 - d) / N + d * P x``, so a step needs no global sum and several
    steps run unrolled in one job (``steps_per_job``) before the state is
    written, with Aitken extrapolation between jobs (the slow mode of this
    iteration decays geometrically, which the extrapolation removes).
    Iteration stops when the L1 change of a plain step falls below
    ``rel_tol * (1 - d) / N``; every rank is at least (1 - d) / N, so each
    ends within about ``rel_tol * d / (1 - d)`` relative of the fixed point.
    After ``max_iter`` steps without convergence an error is raised. Joins are left to the optimizer, which
    sees the true (written) sizes of the state tables.
    """
    nodes = _step(edges.select(F.col(src).alias("airport"))
                  .union(edges.select(F.col(dst).alias("airport"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("airport", F.lit(None).cast("double").alias("pagerank"))
    out_w = edges.groupBy(F.col(src).alias("airport")).agg(F.sum(weight).alias("_out"))
    links = _step(edges.join(out_w.withColumnRenamed("airport", src), src).select(
        F.col(src).alias("airport"), F.col(dst).alias("_to"),
        (F.col(weight) / F.col("_out")).alias("_p")))
    teleport = (1.0 - damping) / n
    tol = rel_tol * teleport

    zero = nodes.select("airport", F.lit(0.0).alias("_c"))

    def advance(x: DataFrame) -> DataFrame:
        # Contributions along links, plus a zero row per node so that nodes
        # without incoming links keep their teleport share: one aggregate.
        contrib = x.join(links, "airport").select(
            F.col("_to").alias("airport"), (F.col("r") * F.col("_p")).alias("_c"))
        return contrib.unionByName(zero).groupBy("airport").agg(
            (F.lit(teleport) + damping * F.sum("_c")).alias("r"))

    x = _step(nodes.select("airport", F.lit(1.0 / n).alias("r")))
    done = 0
    while done < max_iter:
        steps = max(3, min(steps_per_job, max_iter - done))
        older = x
        for _ in range(steps - 2):
            older = advance(older)
        prev = advance(older)
        last = advance(prev)
        done += steps
        # Componentwise Aitken extrapolation from the last three iterates,
        # used only where a component converges monotonically (ratio of
        # successive changes in (0, 1)); it gives the next job a better
        # starting point, while convergence is judged on the plain step.
        a = F.col("r") - F.col("_r1")
        b = F.col("_r1") - F.col("_r2")
        ratio = F.try_divide(a, b)
        smooth = (ratio > 0) & (ratio < 1) & (a != b)
        x = _step(last.join(prev.withColumnRenamed("r", "_r1"), "airport")
                  .join(older.withColumnRenamed("r", "_r2"), "airport")
                  .select("airport", "r",
                          F.when(smooth, F.col("r") - F.try_divide(a * a, a - b))
                          .otherwise(F.col("r")).alias("_next"),
                          F.abs(a).alias("_d")))
        if x.agg(F.sum("_d")).first()[0] < tol:
            x = x.select("airport", "r")
            break
        x = x.select("airport", F.col("_next").alias("r"))
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} steps")
    total = x.agg(F.sum("r")).first()[0]
    return x.select("airport", (F.col("r") / F.lit(total)).alias("pagerank"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``airport, component`` where the component is the smallest code
    reachable ignoring direction (min-label propagation until no label
    changes; the number of steps is the component diameter)."""
    und = _step(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
                .union(edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))).distinct())
    labels = _step(und.select(F.col("a").alias("airport")).distinct()
                   .withColumn("component", F.col("airport")))
    n = labels.count()
    while True:
        offers = (_small(labels.withColumnRenamed("airport", "a"), n).join(und, "a")
                  .groupBy(F.col("b").alias("airport")).agg(F.min("component").alias("_offer")))
        new = labels.join(_small(offers, n), "airport", "left").select(
            "airport", F.least("component", F.coalesce("_offer", "component")).alias("component"),
            (F.col("_offer") < F.col("component")).alias("_changed"))
        labels = _step(new)
        if labels.where("_changed").limit(1).count() == 0:
            return labels.select("airport", "component")


def bfs_hops(edges: DataFrame, source: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``airport, hops, source``: fewest directed edges from the airport in
    ``source`` (a one-row DataFrame with column ``airport``); unreachable
    airports are absent."""
    links = _step(edges.select(F.col(src).alias("airport"), F.col(dst).alias("_to")).distinct())
    visited = _step(source.select("airport", F.lit(0).alias("hops"),
                                  F.col("airport").alias("source")))
    frontier = visited
    hops = 0
    while True:
        hops += 1
        reached = _step(frontier.join(links, "airport")
                        .select(F.col("_to").alias("airport"), "source").distinct()
                        .join(visited.select("airport"), "airport", "left_anti")
                        .select("airport", F.lit(hops).alias("hops"), "source"))
        if reached.limit(1).count() == 0:
            return visited
        visited = _step(visited.unionByName(reached))
        frontier = reached
