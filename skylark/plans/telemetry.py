"""Batch jobs over archived telemetry frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions import binary as B
from skylark.functions.rows import rows_where
from skylark.operators import joins as J
from skylark.operators import telemetry as TM
from skylark.operators.formulas import apply_formulas
from skylark.sources import config as C
from skylark.sources.tables import one_per_seq, read_table


def distinct_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return one_per_seq(read_table(spark, base_dir, "telemetry_frames")
                       .select("seq", "received_at", "head", "payload_type", "packages"))


def processed_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct frame calibrated, checked and rebuilt, with its outcome."""
    config = read_table(spark, base_dir, "config_docs")
    formulas = read_table(spark, base_dir, "formulas")
    frames = TM.with_configuration(distinct_frames(spark, base_dir), config, formulas)
    return TM.process_frames(frames)


def flatten_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    return TM.flatten(distinct_frames(spark, base_dir)).select(
        "seq", "pkg", "pos", "id", "code", "value_origin", "value", "health")


def raw_parameter_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    return TM.flatten(distinct_frames(spark, base_dir)).select(
        "seq", "pkg", "pos", B.bit_text_to_bytes(F.col("value_origin")).alias("raw"))


def _with_configured(frames: DataFrame, config: DataFrame) -> DataFrame:
    """Adds ``configured``: whether ``spacecraft`` was configured when the frame arrived."""
    sc = C.spacecraft_dim(config).select(
        F.col("version").alias("config_version"), "spacecraft", F.lit(True).alias("configured"))
    crowded = J.crowded_keys(frames, "spacecraft")
    return (J.with_part(C.with_config_version(frames, config), crowded, "spacecraft", by="seq")
            .join(J.for_each_part(sc, crowded, "spacecraft"), ["config_version", "spacecraft", "_part"], "left")
            .withColumn("configured", F.coalesce("configured", F.lit(False))).drop("_part"))


def configured_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = one_per_seq(read_table(spark, base_dir, "telemetry_frames")
                         .select("seq", "received_at", F.col("head.spacecraft").alias("spacecraft")))
    return _with_configured(frames, read_table(spark, base_dir, "config_docs")).select("seq", "configured")


def calibrate_user_formulas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of configured spacecraft calibrated with the formulas that users wrote for them."""
    frames = (distinct_frames(spark, base_dir).where(F.col("payload_type") == TM.TELEMETRY_PAYLOAD)
              .withColumn("spacecraft", F.col("head.spacecraft")))
    configured = _with_configured(frames, read_table(spark, base_dir, "config_docs")).where("configured")
    return apply_formulas(TM.flatten(configured, "spacecraft"), read_table(spark, base_dir, "user_formulas"))


def attach_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parameter of every frame with the limits of its spacecraft and
    exact code in the configuration in effect when the frame arrived."""
    config = read_table(spark, base_dir, "config_docs")
    frames = one_per_seq(read_table(spark, base_dir, "telemetry_frames")
                         .select("seq", "received_at", "head", "packages"))
    with_v = C.with_config_version(frames, config)
    params = TM.flatten(with_v.withColumn("_sc", F.col("head.spacecraft")), "config_version", "_sc")
    limits = (C.parameter_limits_dim(config).select(
        F.col("version").alias("config_version"), F.col("spacecraft").alias("_sc"),
        "code", "lower_limit", "upper_limit"))
    return (params.join(limits, ["config_version", "_sc", "code"], "left")
            .select("seq", "pkg", "pos", "code", "lower_limit", "upper_limit"))


def _processed_params(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = processed_frames(spark, base_dir)
    return TM.flatten(frames.withColumn("spacecraft", F.col("head.spacecraft"))
                      .withColumn("time", F.col("head.time")), "spacecraft", "time",
                      where=F.col("outcome") == "processed")


def calibrate(spark: SparkSession, base_dir: str) -> DataFrame:
    return _processed_params(spark, base_dir).select("seq", "pkg", "pos", "value_number", "value_label")


def calibration_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output of calibration: rejected frames with each failing parameter."""
    frames = processed_frames(spark, base_dir)
    return (TM.flatten(frames, where=F.col("outcome") == "rejected").filter("failed")
            .select("seq", "pkg", "pos", "id", "code", "value_origin"))


def limit_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return _processed_params(spark, base_dir).select("seq", "pkg", "pos", "code", "health")


def telemetry_health_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_processed_params(spark, base_dir)
            .groupBy("spacecraft", F.col("health_class"))
            .agg(F.count(F.lit(1)).alias("readings")))


def _handled_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = rows_where(processed_frames(spark, base_dir), F.col("outcome") == "processed")
    return TM.apply_handlers(frames, read_table(spark, base_dir, "param_handlers"))


def apply_handlers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every calibrated parameter after its handler, with the header flag the handler proposed."""
    return TM.flatten(_handled_frames(spark, base_dir)).select(
        "seq", "pkg", "pos", "code", "value_number", "value", F.col("new_head.flag").alias("proposed_flag"))


def override_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """The header flag of every processed frame, and whether a handler replaced the header."""
    return _handled_frames(spark, base_dir).select(
        "seq", F.col("head.flag").alias("flag"), F.col("proposed_head").isNotNull().alias("overridden"))


def handler_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The handler that each parameter code gets, how many readings it sees, and rules that none uses."""
    readings = _processed_params(spark, base_dir).groupBy("spacecraft", "code").agg(F.count(F.lit(1)).alias("readings"))
    rules = read_table(spark, base_dir, "param_handlers").dropDuplicates(["spacecraft", "code"])
    return readings.join(rules, ["spacecraft", "code"], "full").select(
        "spacecraft", "code", F.coalesce("action", F.lit("identity")).alias("action"), "argument",
        F.coalesce("readings", F.lit(0)).alias("readings"))


def rebuild_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = processed_frames(spark, base_dir)
    packages = F.when(F.col("outcome") == "processed", F.col("packages"))
    return (frames.select("seq", F.posexplode(packages).alias("pkg", "p"))
            .select("seq", F.col("pkg").cast("int").alias("pkg"),
                    F.coalesce(F.size("p.params"), F.lit(0)).cast("int").alias("n_params"),
                    F.transform("p.params", lambda x: x["code"]).alias("codes"),
                    F.coalesce(F.size("p.params_map"), F.lit(0)).cast("int").alias("map_size")))


def route_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = one_per_seq(read_table(spark, base_dir, "telemetry_frames").select("seq", "head"))
    return frames.select("seq", TM.result_topic().alias("out_topic"))


def telemetry_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the telemetry job's per-record result."""
    return processed_frames(spark, base_dir).select("seq", "outcome", "out_topic", "n_params")


def parameter_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of calibrated numeric values per spacecraft and code."""
    rows = _processed_params(spark, base_dir).filter(
        F.col("value_number").isNotNull() & ~F.isnan("value_number"))
    qs = [0.25, 0.5, 0.75]
    agg = (rows.groupBy("spacecraft", "code")
           .agg(F.percentile_approx("value_number", qs, 10000).alias("v")))
    return agg.select("spacecraft", "code", F.posexplode("v").alias("i", "value")).select(
        "spacecraft", "code", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        "value")


def parameter_latest_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest calibrated value and health per spacecraft and code (greatest
    frame time, then seq, pkg, pos); a partial ``max_by`` per task keeps a hot
    spacecraft from piling up in one task."""
    rows = _processed_params(spark, base_dir)
    order = F.struct("time", "seq", "pkg", "pos")
    return (rows.groupBy("spacecraft", "code")
            .agg(F.max_by(F.struct("time", "value_number", "value_label", "health"), order).alias("r"))
            .select("spacecraft", "code", "r.time", "r.value_number", "r.value_label", "r.health"))


def limit_violation_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive HIGH/LOW readings per spacecraft and code, in frame time order."""
    from skylark.operators.episodes import violation_episodes
    rows = _processed_params(spark, base_dir).select(
        "spacecraft", "code", "time", "seq", "pkg", "pos", "health")
    return violation_episodes(rows)
