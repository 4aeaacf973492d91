"""Episodes of consecutive out-of-limit readings.

An episode is a maximal run of consecutive readings (per spacecraft and code,
in frame time order) whose health is HIGH or LOW.

A plain "gaps and islands" window over each key would sort a key's whole
history in one task, and one spacecraft can send a large share of all
telemetry. Instead runs are found inside (key, hour) buckets, in parallel;
then only the runs touching a bucket's first or last reading (at most two per
bucket) are stitched across buckets with a small window over those boundary
runs and per-bucket summaries.

The readings are read once: one window pass and one aggregation reduce them
to one row per in-bucket run and per bucket, which is checkpointed; the
stitching works on that compact table only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylark.session import materialize

BUCKET_SECONDS = 3600


def violation_episodes(rows: DataFrame, keys: tuple[str, ...] = ("spacecraft", "code"),
                       order: tuple[str, ...] = ("time", "seq", "pkg", "pos"),
                       time_col: str = "time", health_col: str = "health") -> DataFrame:
    """``keys…, start_time, end_time, readings, worst`` for every episode."""
    k = list(keys)
    df = (rows.withColumn("_o", F.struct(*order))
          .withColumn("_b", F.floor(F.unix_seconds(F.col(time_col)) / BUCKET_SECONDS))
          .withColumn("_v", F.coalesce(F.col(health_col).isin("HIGH", "LOW"), F.lit(False))))
    in_bucket = Window.partitionBy(*k, "_b").orderBy("_o")
    whole_bucket = Window.partitionBy(*k, "_b")
    by_state = Window.partitionBy(*k, "_b", "_v").orderBy("_o")
    df = (df.withColumn("_rn", F.row_number().over(in_bucket))
          .withColumn("_n", F.count(F.lit(1)).over(whole_bucket))
          .withColumn("_ends_viol", F.max_by("_v", "_o").over(whole_bucket))
          # Non-violating readings of a bucket share group -1; it only marks
          # that the bucket exists.
          .withColumn("_grp", F.when(F.col("_v"), F.col("_rn") - F.row_number().over(by_state))
                      .otherwise(F.lit(-1))))
    groups = materialize(
        df.groupBy(*k, "_b", "_grp")
        .agg(F.min("_o").alias("_start"), F.max("_o").alias("_end"),
             F.count(F.lit(1)).alias("readings"),
             F.max(F.col(health_col) == "HIGH").alias("_high"),
             F.min("_rn").alias("_first_rn"), F.max("_rn").alias("_last_rn"),
             F.first("_n").alias("_n"), F.first("_ends_viol").alias("_ends_viol")))

    buckets = groups.groupBy(*k, "_b").agg(F.first("_ends_viol").alias("_ends_viol"))
    prev = (buckets.withColumn("_prev_ends_viol",
                               F.lag("_ends_viol").over(Window.partitionBy(*k).orderBy("_b")))
            .select(*k, "_b", "_prev_ends_viol"))
    islands = (groups.filter(F.col("_grp") >= 0)
               .withColumn("_edge", (F.col("_first_rn") == 1) | (F.col("_last_rn") == F.col("_n"))))

    inner = islands.filter(~F.col("_edge")).select(*k, "_start", "_end", "readings", "_high")
    edges = (islands.filter("_edge").join(prev, [*k, "_b"])
             .withColumn("_continues", (F.col("_first_rn") == 1)
                         & F.coalesce(F.col("_prev_ends_viol"), F.lit(False))))
    chain_w = (Window.partitionBy(*k).orderBy("_b", "_first_rn")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    edges = edges.withColumn("_chain", F.sum(F.when(F.col("_continues"), 0).otherwise(1)).over(chain_w))
    stitched = (edges.groupBy(*k, "_chain")
                .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"),
                     F.sum("readings").alias("readings"), F.max("_high").alias("_high"))
                .drop("_chain"))

    episodes = inner.unionByName(stitched)
    return episodes.select(*k, F.col("_start")[time_col].alias("start_time"),
                           F.col("_end")[time_col].alias("end_time"),
                           F.col("readings").cast("bigint").alias("readings"),
                           F.when(F.col("_high"), F.lit("HIGH")).otherwise(F.lit("LOW")).alias("worst"))
