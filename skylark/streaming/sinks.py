"""Idempotent file sinks and keyed tables for micro-batch jobs.

``foreachBatch`` is at-least-once: after a failure Spark replays the last
micro-batch with the same batch id. Every sink here writes the rows of batch
``n`` into partition ``batch_id=n`` with dynamic partition overwrite, so a
replay replaces exactly what the first attempt wrote and adds nothing.

A keyed table is stored merge-on-read: each batch appends its new values for
the keys it touched, and readers take the latest value per key. Writing never
rewrites old batches, so a batch costs what it carries, not the table size;
:func:`compact` folds the log into one snapshot when it grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored under ``path``; a storage fault is raised, not taken for "nothing"."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write one micro-batch idempotently under ``path``.

    The first write also leaves an empty file with the columns, so a topic
    that never gets a row can still be read.
    """
    spark = df.sparkSession
    if not exists(spark, path):
        kinds = dict(df.dtypes)
        folders = [f"{c}={'none' if kinds[c] == 'string' else -1}" for c in partition_by or []] + [f"{BATCH_COL}=-1"]
        empty = spark.createDataFrame([], df.drop(*(partition_by or [])).schema)
        empty.write.mode("overwrite").format(fmt).save("/".join([path, *folders]))
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or []), BATCH_COL)
     .format(fmt)
     .save(path))


def read_batches(spark: SparkSession, path: str, schema_hint: DataFrame | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Everything written under ``path``; an empty frame shaped like
    ``schema_hint`` when nothing has been written yet."""
    if schema_hint is None or exists(spark, path):
        return spark.read.format(fmt).load(path)
    return schema_hint.limit(0).withColumn(BATCH_COL, F.lit(None).cast("bigint"))


def first_copies(batch: DataFrame, path: str, batch_id: int, keys: list[str]) -> DataFrame:
    """The rows of ``batch`` whose record (``keys``) no earlier batch has taken, one row each.

    Copies of a record are identical, so they share the day they were received:
    the log of taken records under ``path`` is kept by day, and a batch reads
    only its own days of it. A replayed batch looks at earlier batches only and
    therefore takes the same records again.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.datediff(F.col("received_at"), F.lit("1970-01-01")), F.lit(-1))
    rows = batch.dropDuplicates(keys).withColumn("_day", day)
    if exists(spark, path):
        days = [r["_day"] for r in batch.select(day.alias("_day")).distinct().collect()]
        taken = (spark.read.parquet(path).where(F.col("_day").isin(days) & F.col(BATCH_COL).between(0, batch_id - 1))
                 .select("_day", *keys))
        rows = rows.join(taken, ["_day", *keys], "left_anti")
    rows = rows.persist()
    write_batch(rows.select(*keys, "_day"), path, batch_id, ["_day"])
    return rows


def upsert(df: DataFrame, path: str, batch_id: int) -> None:
    """Append this batch's values for the keys it touched."""
    write_batch(df, path, batch_id)


def latest_per_key(log: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Current state of a keyed table: per key, the row with the greatest
    ``order`` (default: the latest batch). A keyed ``max_by`` aggregates
    map-side first, so a hot key does not gather in one task."""
    order_cols = order or [BATCH_COL]
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    best = (log.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), F.struct(*order_cols, BATCH_COL)).alias("_r")))
    return best.select(*keys, *[F.col("_r")[c].alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: list[str], out_path: str,
            order: list[str] | None = None) -> None:
    """Fold a keyed log into one snapshot folder (written to ``out_path``)."""
    latest_per_key(spark.read.parquet(path), keys, order).write.mode("overwrite").parquet(out_path)

