"""Outliers: samples far from the mean of their group, removed until none is left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.session import materialize

# A sample just at the limit stays, as one of ten can be; rounding must not push it over.
ROUNDING = 1e-9


def removal_rounds(samples: DataFrame, keys: list[str], value: str, deviations: float = 3.0) -> DataFrame:
    """``samples`` with ``removed_in_round``: the round that removed the sample, from 1, or null if it stays.

    A round removes the samples farther than ``deviations`` standard deviations
    from the mean of those left in their group (``keys``, never null). That
    always leaves the samples between two values, so a group is known by these
    two, and samples are neither moved nor written again from round to round.
    Only groups that have just lost samples go on. A group with a value that is
    not finite has no mean and loses none.
    """
    if deviations <= 1:
        raise ValueError("deviations must be more than 1, or a round could remove a whole group")
    # Measured from the smallest value, so that large values keep their last digits.
    base = samples.groupBy(*keys).agg(F.min(value).alias("_base"))
    moved = materialize(samples.join(base, keys).withColumn("_v", F.col(value) - F.col("_base")).drop("_base"))
    v = F.col("_v")

    def measured(rows: DataFrame) -> DataFrame:
        reach = deviations * (1 + ROUNDING) * F.stddev_pop(v)
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.avg(v).alias("_mean"), reach.alias("_reach"),
                                       F.min(v).alias("_low"), F.max(v).alias("_high"))

    open_ = materialize(measured(moved).where(~F.isnan("_reach")))
    rounds, done = None, 0
    while True:
        within = v.between(F.col("_low"), F.col("_high")) & (F.abs(v - F.col("_mean")) <= F.col("_reach"))
        left = measured(moved.select(*keys, "_v").join(open_, keys).where(within))
        fewer = left.join(open_.select(*keys, F.col("_n").alias("_before")), keys).where("_n < _before").drop("_before")
        open_ = materialize(fewer)
        if open_.isEmpty():
            break
        done += 1
        bounds = open_.select(*keys, F.struct(F.lit(done).alias("round"), "_low", "_high").alias("_round"))
        rounds = bounds if rounds is None else rounds.unionByName(bounds)
    if rounds is None:
        return moved.drop("_v").withColumn("removed_in_round", F.lit(None).cast("int"))
    history = rounds.groupBy(*keys).agg(F.collect_list("_round").alias("_rounds"))
    removed = F.array_min(F.transform(F.filter("_rounds", lambda r: ~v.between(r["_low"], r["_high"])), lambda r: r["round"]))
    return moved.join(history, keys, "left").withColumn("removed_in_round", removed).drop("_v", "_rounds")
