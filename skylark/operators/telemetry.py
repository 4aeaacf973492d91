"""Telemetry frames: calibration, limit checks and frame rebuilding.

A telemetry frame holds packages of parameters; each parameter carries raw
bits as text. The job calibrates every parameter with the formula of its
spacecraft and parameter id, checks the result against that spacecraft's
limits, and rebuilds the frame. One failing parameter rejects the frame.

Everything runs *inside the frame row*: each frame is joined (broadcast) to
its spacecraft's formula map and its configuration's limit map, and nested
``transform`` / ``exists`` expressions do the per-parameter work. Frames are
never flattened and regrouped, so the job needs no shuffle beyond the ``seq``
de-duplication, and whole-frame failure is a single ``exists``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.functions import binary as B
from skylark.operators import joins as J
from skylark.sources import config as C

TELEMETRY_PAYLOAD = "ttc.TelemeterFrame"

# Result topics by transfer type (live, delayed, simulated); anything else
# goes to the simulated topic.
RESULT_TOPICS = {0: "tm_result_actual", 1: "tm_result_delay", 2: "tm_result_simulate"}
DEFAULT_RESULT_TOPIC = "tm_result_simulate"

HEALTH_HIGH, HEALTH_LOW, HEALTH_NORMAL = "HIGH", "LOW", "NORMAL"


# ------------------------------------------------------------------ lookups

def formula_maps(formulas: DataFrame) -> DataFrame:
    """One row per spacecraft: ``formulas`` maps parameter id to its formula.
    The map of one spacecraft is bounded by its parameter count."""
    f = formulas.dropDuplicates(["spacecraft", "param_id"])
    return (f.groupBy("spacecraft")
            .agg(F.map_from_entries(F.collect_list(F.struct(
                "param_id", F.struct("kind", "coefficients", "labels")))).alias("formulas")))


def limit_maps(limits: DataFrame) -> DataFrame:
    """One row per (version, spacecraft): ``limits`` maps code to lower and upper limit."""
    lim = limits.filter(F.col("code").isNotNull()).dropDuplicates(["version", "spacecraft", "code"])
    return (lim.groupBy("version", "spacecraft")
            .agg(F.map_from_entries(F.collect_list(F.struct(
                "code", F.struct("lower_limit", "upper_limit")))).alias("limits")))


def with_configuration(frames: DataFrame, config_docs: DataFrame, formulas: DataFrame) -> DataFrame:
    """Adds ``config_version``, ``configured``, the spacecraft's formula map and
    the limit map of the configuration in effect at ``received_at``.

    How the lookups are joined is left to Spark, which knows their sizes when
    they are done. One spacecraft can send a large share of all frames, so its
    frames are dealt to several tasks.
    """
    df = C.with_config_version(frames, config_docs).withColumn("_sc", F.col("head.spacecraft"))
    crowded = J.crowded_keys(frames.select(F.col("head.spacecraft").alias("_sc")), "_sc")
    sc = (C.spacecraft_dim(config_docs)
                         .select(F.col("version").alias("config_version"),
                                 F.col("spacecraft").alias("_sc"), F.lit(True).alias("configured")))
    fm = (formula_maps(formulas).withColumnRenamed("spacecraft", "_sc"))
    lm = (limit_maps(C.parameter_limits_dim(config_docs))
                         .withColumnRenamed("version", "config_version")
                         .withColumnRenamed("spacecraft", "_sc"))
    sc, fm, lm = (J.for_each_part(lookup, crowded, "_sc") for lookup in (sc, fm, lm))
    return (J.with_part(df, crowded, "_sc", by="seq")
            .join(sc, ["config_version", "_sc", "_part"], "left")
            .join(lm, ["config_version", "_sc", "_part"], "left")
            .join(fm, ["_sc", "_part"], "left")
            .withColumn("configured", F.coalesce("configured", F.lit(False)))
            .drop("_sc", "_part"))


# ------------------------------------------------------------ per parameter

def _bytes_stage(x: Column) -> Column:
    """Stage 1: the bit text cut into byte chunks."""
    return x.withField("_chunks", B.bit_text_chunks(x["value_origin"]))


def _value_stage(x: Column, formula: Column) -> Column:
    """Stage 2: bytes, their unsigned big-endian value and the formula."""
    chunks = x["_chunks"]
    hex_bytes = F.transform(chunks, lambda c: F.lpad(F.conv(c, 2, 16), 2, "0"))
    return (x.withField("raw", F.unhex(F.array_join(hex_bytes, "")))
            .withField("_x", B.unsigned_big_endian(chunks))
            .withField("_bits", F.size(chunks) * 8)
            .withField("_formula", formula))


def _calibrated_stage(x: Column) -> Column:
    """Stage 3: the calibrated value and whether calibration failed.

    Formula kinds: ``unsigned`` (x), ``signed`` (two's complement over all
    bytes), ``polynomial`` (c0 + c1 x + c2 x², a missing coefficient is 0) and
    ``enumeration`` (the label of x, or x itself when unlabelled). A missing
    formula, unreadable bits or an unknown kind fail.
    """
    value, formula = x["_x"], x["_formula"]
    half = F.pow(F.lit(2.0), x["_bits"] - 1)
    signed = F.when(value >= half, value - 2 * half).otherwise(value)
    coef = formula["coefficients"]

    def c(i: int) -> Column:
        return F.coalesce(F.try_element_at(coef, F.lit(i + 1)), F.lit(0.0))

    poly = c(0) + c(1) * value + c(2) * value * value
    kind = formula["kind"]
    # The number may be too large for a double to hold exactly, so labels are found by the bytes.
    label = F.when(kind == "enumeration", F.try_element_at(formula["labels"], C.hex_to_long(F.hex(x["raw"]))))
    number = (F.when(kind == "unsigned", value)
              .when(kind == "signed", signed)
              .when(kind == "polynomial", poly)
              .when((kind == "enumeration") & label.isNull(), value))
    known_kind = kind.isin("unsigned", "signed", "polynomial", "enumeration")
    failed = formula.isNull() | x["raw"].isNull() | ~F.coalesce(known_kind, F.lit(False))
    return (x.withField("value_number", number)
            .withField("value_label", label)
            .withField("failed", failed))


def limit_health(value: Column, lower: Column, upper: Column, health: Column) -> Column:
    """Health against limits, only when both exist: above upper is HIGH (tested
    first), below lower is LOW, otherwise NORMAL; a value equal to a limit, a
    NaN or a non-numeric value is NORMAL. Without both limits the health is
    left as it came."""
    both = lower.isNotNull() & upper.isNotNull()
    numeric = value.isNotNull() & ~F.isnan(value)
    checked = (F.when(numeric & (value > upper), F.lit(HEALTH_HIGH))
               .when(numeric & (value < lower), F.lit(HEALTH_LOW))
               .otherwise(F.lit(HEALTH_NORMAL)))
    return F.when(both, checked).otherwise(health)


def _limits_stage(x: Column, limits: Column) -> Column:
    """Stage 4: the limits of the parameter's code."""
    lim = F.try_element_at(limits, x["code"])
    return x.withField("lower_limit", lim["lower_limit"]).withField("upper_limit", lim["upper_limit"])


def _health_stage(x: Column) -> Column:
    """Stage 5: health, its class for reporting, and the value as text."""
    lower, upper = x["lower_limit"], x["upper_limit"]
    health = limit_health(x["value_number"], lower, upper, x["health"])
    limit_class = (F.when(lower.isNotNull() & upper.isNotNull(), health)
                   .when(lower.isNotNull() | upper.isNotNull(), F.lit("unchecked_one_limit"))
                   .otherwise(F.lit("unchecked_no_limits")))
    return (x.withField("value", F.coalesce(x["value_label"], x["value_number"].cast("string")))
            .withField("health", health).withField("health_class", limit_class))


def _per_param(df: DataFrame, fn) -> DataFrame:
    return df.withColumn("packages", F.transform("packages", lambda p: p.withField(
        "params", F.transform(p["params"], fn))))


def calibrate_and_check(frames: DataFrame) -> DataFrame:
    """Calibrate every parameter and check it against its limits.

    Each stage is its own ``transform`` over the arrays the previous stage
    produced, so every intermediate value is computed once per parameter:
    expressions inside a lambda are not shared, and one large lambda would
    recompute the bit parsing for every field that reads it.
    """
    df = _per_param(frames, _bytes_stage)
    df = _per_param(df, lambda x: _value_stage(x, F.try_element_at(F.col("formulas"), x["id"])))
    df = _per_param(df, _calibrated_stage)
    df = _per_param(df, lambda x: _limits_stage(x, F.col("limits")))
    df = _per_param(df, _health_stage)
    return _per_param(df, lambda x: x.dropFields("_chunks", "_x", "_bits", "_formula"))


def _by_code(params: Column) -> Column:
    """Parameters with a code, sorted by code and then position."""
    indexed = F.transform(params, lambda p, i: F.struct(i.alias("i"), p["code"].alias("code"), p.alias("p")))
    keyed = F.filter(indexed, lambda e: e["code"].isNotNull())
    return F.array_sort(keyed, lambda a, b: F.when(a["code"] < b["code"], -1)
                        .when(a["code"] > b["code"], 1)
                        .when(a["i"] < b["i"], -1).when(a["i"] > b["i"], 1).otherwise(0))


def _last_per_code(ordered: Column) -> Column:
    """Map from code to parameter from a materialized :func:`_by_code` array: a
    repeated code keeps its last entry and entries under other codes stay."""
    n = F.size(ordered)
    last = F.filter(ordered, lambda e, i: (i == n - 1) | (ordered[i + 1]["code"] != e["code"]))
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["code"], e["p"])))


def with_code_maps(df: DataFrame) -> DataFrame:
    """Adds each package's ``params_map``. The sort by code runs in its own
    projection, so the map is built from a materialized array in O(n log n)."""
    df = df.withColumn("packages", F.transform("packages", lambda p: p.withField("_by_code", _by_code(p["params"]))))
    return df.withColumn("packages", F.transform("packages", lambda p: p.withField(
        "params_map", _last_per_code(p["_by_code"])).dropFields("_by_code")))


# -------------------------------------------------------------- per frame

def result_topic() -> Column:
    t = F.col("head.transfer_type")
    topic = F.lit(DEFAULT_RESULT_TOPIC)
    for code, name in reversed(list(RESULT_TOPICS.items())):
        topic = F.when(t == code, F.lit(name)).otherwise(topic)
    return topic


def process_frames(frames: DataFrame) -> DataFrame:
    """Calibrate, check and rebuild frames that went through :func:`with_configuration`.

    Adds ``failed``, ``outcome`` (``dropped``, ``forwarded``, ``rejected`` or
    ``processed``), ``out_topic``, ``n_params`` and, for every package, the
    checked ``params`` and a ``params_map`` keeping each code's last entry.
    """
    df = calibrate_and_check(frames)
    df = df.withColumn("failed", F.coalesce(F.exists("packages", lambda p: F.exists(
        p["params"], lambda x: x["failed"])), F.lit(False)))
    df = with_code_maps(df)
    valid = F.coalesce(F.col("payload_type") == TELEMETRY_PAYLOAD, F.lit(False))
    outcome = (F.when(~valid, F.lit("dropped"))
               .when(~F.col("configured"), F.lit("forwarded"))
               .when(F.col("failed"), F.lit("rejected"))
               .otherwise(F.lit("processed")))
    n_params = F.aggregate("packages", F.lit(0).cast("bigint"),
                           lambda acc, p: acc + F.coalesce(F.size(p["params"]), F.lit(0)))
    return (df.withColumn("outcome", outcome)
            .withColumn("out_topic", F.when(F.col("outcome").isin("processed", "forwarded"), result_topic()))
            .withColumn("n_params", F.coalesce(n_params, F.lit(0).cast("bigint"))))


def flatten(frames: DataFrame, *frame_cols: str, where: Column | None = None) -> DataFrame:
    """One row per parameter: ``pkg`` and ``pos`` from 0, in frame order.
    Empty packages and frames without packages give no rows.

    ``where`` keeps only the frames it holds for. It is applied inside the
    explode rather than as a filter, so the optimizer cannot push it below
    (and re-evaluate) the per-parameter expressions that produced the frame.
    """
    packages = F.col("packages") if where is None else F.when(where, F.col("packages"))
    return (frames.select("seq", *frame_cols, F.posexplode(packages).alias("pkg", "package"))
            .select("seq", *frame_cols, "pkg", F.posexplode("package.params").alias("pos", "param"))
            .select("seq", *frame_cols, F.col("pkg").cast("int").alias("pkg"),
                    F.col("pos").cast("int").alias("pos"), "param.*"))


def apply_handlers(frames: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Post-process each parameter with its handler.

    ``rules`` has ``spacecraft`` (null for any), ``code``, ``action`` and
    ``argument`` (number or text). Actions: ``scale`` and ``offset`` rewrite a
    numeric value; ``rename`` makes the argument the parameter's code;
    ``set_flag`` and ``set_destination`` propose a new header carrying the
    value as that field. A parameter without a rule is left as it is.
    Every handler sees the original frame header.
    """
    if rules is None:
        return frames.withColumn("packages", F.transform("packages", lambda p: p.withField(
            "params", F.transform(p["params"], lambda x: x.withField(
                "new_head", F.lit(None).cast(frames.schema["head"].dataType)))))).withColumn(
            "proposed_head", F.lit(None).cast(frames.schema["head"].dataType))
    rules = rules.dropDuplicates(["spacecraft", "code"])
    keyed = (rules.groupBy("spacecraft")
             .agg(F.map_from_entries(F.collect_list(F.struct(
                 "code", F.struct("action", "argument")))).alias("_rules")))
    per_sc = (keyed.filter(F.col("spacecraft").isNotNull())
                             .withColumnRenamed("spacecraft", "_sc"))
    # A global aggregate yields exactly one row, even with no such rules.
    any_sc = (rules.filter(F.col("spacecraft").isNull())
              .agg(F.map_from_entries(F.collect_list(F.struct(
                  "code", F.struct("action", "argument")))).alias("_any")))
    df = (frames.withColumn("_sc", F.col("head.spacecraft"))
          .join(per_sc, ["_sc"], "left").crossJoin(F.broadcast(any_sc)))

    def handle(x: Column) -> Column:
        rule = F.coalesce(F.try_element_at(F.col("_rules"), x["code"]),
                          F.try_element_at(F.col("_any"), x["code"]))
        action, arg = rule["action"], rule["argument"].try_cast("double")
        v = x["value_number"]
        new_v = (F.when(action == "scale", v * arg).when(action == "offset", v + arg).otherwise(v))
        head = F.col("head")
        new_head = (F.when(action == "set_flag", head.withField("flag", v.try_cast("int")))
                    .when(action == "set_destination", head.withField("destination", v.try_cast("bigint"))))
        return (x.withField("value_number", new_v)
                .withField("value", F.coalesce(x["value_label"], new_v.cast("string")))
                .withField("code", F.when(action == "rename", rule["argument"].cast("string")).otherwise(x["code"]))
                .withField("new_head", new_head))

    df = df.withColumn("packages", F.transform("packages", lambda p: p.withField(
        "params", F.transform(p["params"], handle))))
    return override_header(with_code_maps(df.drop("_sc", "_rules", "_any")))


def override_header(frames: DataFrame) -> DataFrame:
    """Replace the header with the last non-null header proposed by any
    parameter's handler, in package and parameter order."""
    proposals = F.filter(F.flatten(F.transform("packages", lambda p: F.transform(
        p["params"], lambda x: x["new_head"]))), lambda h: h.isNotNull())
    last = F.try_element_at(proposals, F.lit(-1))
    return (frames.withColumn("proposed_head", last)
            .withColumn("head", F.coalesce(F.col("proposed_head"), F.col("head"))))


def regroup_frames(params: DataFrame, package_counts: DataFrame) -> DataFrame:
    """Rebuild frames from flattened parameters (the inverse of :func:`flatten`).

    ``params`` has ``seq, pkg, pos`` and the parameter fields; ``package_counts``
    has ``seq, n_packages`` so that empty packages come back too. Packages and
    parameters return to their positions, and each package gets a map by code
    keeping the last entry of a repeated code. Each group is one frame's
    content, gathered with map-side partial aggregation.
    """
    fields = [c for c in params.columns if c not in ("seq", "pkg", "pos")]
    per_package = (params.groupBy("seq", "pkg")
                   .agg(F.array_sort(F.collect_list(F.struct("pos", F.struct(*fields).alias("p")))).alias("_e"))
                   .select("seq", "pkg", F.transform("_e", lambda e: e["p"]).alias("params")))
    slots = package_counts.select("seq", F.explode(F.sequence(F.lit(0), F.col("n_packages") - 1)).alias("pkg")) \
        .filter(F.col("pkg") >= 0)
    full = (slots.join(per_package, ["seq", "pkg"], "left")
            .withColumn("params", F.coalesce("params", F.array().cast(per_package.schema["params"].dataType))))
    by_pkg = (full.groupBy("seq")
              .agg(F.array_sort(F.collect_list(F.struct("pkg", "params"))).alias("_k")))
    frames = by_pkg.select("seq", F.transform("_k", lambda e: F.struct(e["params"].alias("params")))
                           .alias("packages"))
    return with_code_maps(frames)
