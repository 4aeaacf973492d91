"""Id maps that change notices reload while replies are being resolved.

Replies and notices are read as one stream, so they share one state: when each
version of a map came into use. A notice puts the newest version fetched by
then into use. Since versions only grow, the earliest notice that named a
version says all there is to know, and the state has one row per version and
map, however many notices arrive.

A notice can be read after replies that were received later than it. The
replies between are then resolved again, and readers take the newest result of
each, so the order of reading makes no difference in the end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators import predictions as P
from skylark.sources import config as C
from skylark.sources.tables import stream_table
from skylark.streaming import jobs as J
from skylark.streaming import sinks as S


class IdMap(NamedTuple):
    """A map from names in replies to ids, and the notices that reload it."""

    build: Callable[[DataFrame], DataFrame]
    name: str
    id: str
    refresh: str


MAPS = {"satellites": IdMap(C.satellite_catalog_dim, "sat_id", "spacecraft", "spacecraft"),
        "devices": IdMap(C.device_dim, "station_name", "source", "devices")}


def reloads(notices: DataFrame, config: DataFrame) -> DataFrame:
    """Which version each notice puts into use, per map: ``map``, ``version``, ``since``.

    A map starts with the smallest version, which has no ``since``.
    """
    fetched = config.groupBy("version").agg(F.min("fetched_at").alias("fetched_at"))
    smallest = fetched.agg(F.min("version").alias("smallest"))
    named = F.create_map(*(F.lit(x) for name, of in MAPS.items() for x in (of.refresh, name)))
    tagged = J.classify_changes(notices).select(named[F.col("refresh")].alias("map"), "received_at")
    # One row per configuration version: small enough for every task.
    found = (tagged.join(F.broadcast(fetched), F.col("fetched_at") <= F.col("received_at"), "left")
             .groupBy("map", "received_at").agg(F.max("version").alias("version")))
    first = smallest.select(F.explode(F.array(*map(F.lit, MAPS))).alias("map"), F.col("smallest").alias("version"), F.lit(None).cast("timestamp").alias("since"))
    return (found.where("version is not null").groupBy("map", "version").agg(F.min("received_at").alias("since"))
            .unionByName(first))


def in_use(log: DataFrame) -> DataFrame:
    """The state: per map and version when it came into use first; null means from the beginning."""
    return log.groupBy("map", "version").agg(F.when(F.count_if(F.col("since").isNull()) == 0, F.min("since")).alias("since"))


def resolve(replies: DataFrame, state: DataFrame, maps: DataFrame) -> DataFrame:
    """Adds to each reply the version of each map in use when it was received, and the ids found there."""
    rows = replies
    for name, of in MAPS.items():
        version = f"{name}_version"
        versions = state.where(F.col("map") == name).select("version", "since")
        # As few rows as there are configuration versions; a reply takes the greatest one in use by then.
        by_time = versions.agg(F.array_sort(F.collect_list(F.struct("version", "since"))).alias("_versions"))
        used = F.filter("_versions", lambda v: v["since"].isNull() | (v["since"] <= F.col("received_at")))
        rows = rows.join(F.broadcast(by_time)).withColumn(version, F.element_at(used, -1)["version"]).drop("_versions")
        ids = maps.where(F.col("map") == name).select(F.col("version").alias(version), F.col("name").alias(of.name), F.col("id").alias(of.id))
        rows = rows.join(ids, [version, of.name], "left")
    return rows.select("seq", "received_at", "sat_id", "station_name", "satellites_version", "devices_version", "spacecraft", "source")


def _load_maps(config: DataFrame, needed: DataFrame) -> DataFrame:
    """The rows of the maps that ``needed`` (map, version) names."""
    parts = [of.build(config).select(F.lit(name).alias("map"), "version", "name", F.col(of.id).alias("id")) for name, of in MAPS.items()]
    return parts[0].unionByName(parts[1]).join(F.broadcast(needed), ["map", "version"], "left_semi")


def run_prediction_ids(spark: SparkSession, source_dir: str, out_dir: str, config_dir: str | None = None,
                       max_files_per_trigger: int | None = None, landing: bool = False) -> None:
    """Resolve the names in prediction replies with maps that change notices reload."""
    def source(table: str, rank: int, *columns: Column) -> DataFrame:
        return (stream_table(spark, source_dir, table, max_files_per_trigger, landing)
                .select(F.lit(rank).alias("rank"), "seq", "received_at", *columns))

    stream = source("prediction_replies", 0, F.col("data_str"), F.lit(None).cast("int").alias("notice_type")).unionByName(
        source("change_notices", 1, F.lit(None).cast("string").alias("data_str"), F.col("notice_type")))

    def log(name: str, before: int) -> DataFrame | None:
        path = f"{out_dir}/{name}"
        return spark.read.parquet(path).where(F.col(S.BATCH_COL).between(0, before)) if S.exists(spark, path) else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        config = J.config_of_batch(spark, config_dir or source_dir, out_dir, "prediction_ids", batch_id)
        old = log("reloads", batch_id - 1)
        S.write_batch(reloads(batch.where("rank = 1"), config), f"{out_dir}/reloads", batch_id)
        state = in_use(log("reloads", batch_id))
        new = state if old is None else state.exceptAll(in_use(old))
        new = new.persist()
        # Only a map that got another version is loaded, and only that version.
        known = log("maps", batch_id - 1)
        needed = new.select("map", "version") if known is None else new.select("map", "version").join(
            known.select("map", "version").distinct(), ["map", "version"], "left_anti")
        S.write_batch(_load_maps(config, needed), f"{out_dir}/maps", batch_id)

        replies = P.parse_replies(batch.where("rank = 0")).select("seq", "received_at", "sat_id", "station_name", "parses").persist()
        rows = replies.where("parses").drop("parses")
        earlier = log("resolved", batch_id - 1)
        # Replies that another version should have served: at most one condition for each new version.
        late = [(F.col("received_at") >= F.lit(r["since"])) & (F.col(f"{r['map']}_version") < r["version"]) for r in new.where("since is not null").collect()]
        if earlier is not None and late:
            rows = rows.unionByName(earlier.where(reduce(Column.__or__, late)).select(*rows.columns).distinct())
        S.upsert(resolve(rows, state, log("maps", batch_id)), f"{out_dir}/resolved", batch_id)
        replies.unpersist()
        new.unpersist()

    J.run_available(stream, handle, out_dir, "prediction_ids", once=["rank", "seq"])


def read_prediction_ids(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest result for every reply."""
    return S.latest_per_key(spark.read.parquet(f"{out_dir}/resolved"), ["seq"]).select(
        "seq", "satellites_version", "devices_version", "spacecraft", "source")
