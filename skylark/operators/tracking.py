"""Tracking frames: validity, decoding, keys and routing.

A tracking frame carries one range, range-rate or angle measurement as a packed
little-endian payload. Every function here is a projection or a filter over
frame rows, so a whole tracking job runs as one pipelined stage per input
split; the only shuffles in the jobs that use them are the ``seq``
de-duplication and the prediction joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.functions import binary as B

# Data type codes (header BID) of the three measurement kinds.
RANGE = 0x00100601
RANGE_RATE = 0x00100603
ANGLE = 0x00100605
KNOWN_TYPES = [RANGE, RANGE_RATE, ANGLE]

RAW_PAYLOAD = "ttc.RawData"

# Payload layouts, little-endian, in byte order.
RANGE_LAYOUT = ("HIqqH", ["status", "time", "distance", "delta_t_raw", "snr"])
RANGE_RATE_SHORT = ("HIiih", ["status", "time", "speed", "frequency_diff_raw", "snr"])
RANGE_RATE_LONG = ("HIiiih", ["status", "time", "speed", "unused", "frequency_diff_raw", "snr"])
ANGLE_LAYOUT = ("BIiihhhhh", ["status", "time", "a", "e", "delt_a1", "delt_e1",
                              "delt_a2", "delt_e2", "snr"])

# Status bit fields as (name, width), most significant bit first, wire order.
RANGE_STATUS = [("channel", 2), ("model", 2), ("cm", 2), ("spectrum", 2), ("fm", 2),
                ("mix_frequency", 1), ("measure_frequency", 1), ("ttc_rate", 1),
                ("measure_num", 1), ("sample_rate", 2)]
RANGE_RATE_STATUS = [("channel", 2), ("model", 2), ("speed_calculus", 2), ("spectrum", 2),
                     ("fm", 2), ("sample_cycle", 3), ("unused", 3)]
ANGLE_STATUS = [("channel", 2), ("model", 2), ("sample_rate", 2), ("spectrum", 2)]
STATUS_COLUMNS = ["channel", "model", "cm", "spectrum", "fm", "mix_frequency",
                  "measure_frequency", "ttc_rate", "measure_num", "sample_rate",
                  "speed_calculus", "sample_cycle"]

# Frequency model code for spread-spectrum two; only it keeps deltT / frequencyDiff.
SPREAD_SPECTRUM_TWO = 2

# Output topics by data type; simulated traffic gets a prefix.
TOPIC_BY_TYPE = {RANGE: "WCDistance", RANGE_RATE: "WCSpeed", ANGLE: "WCAngle"}
ERROR_TOPIC = "WCError"
SIMULATED_PREFIX = "simulate_"
SIMULATED = 2

VARIANTS = {RANGE: "range", RANGE_RATE: "range_rate", ANGLE: "angle"}


def _type() -> Column:
    return F.col("head.type")


def _len() -> Column:
    return F.length(F.col("payload"))


def long_enough(type_col: Column | None = None, length: Column | None = None) -> Column:
    """Whether the payload holds its type's layout: range 24+ bytes, range rate
    exactly 16 or 20+, angle 23+. False for unknown types."""
    t = _type() if type_col is None else type_col
    n = _len() if length is None else length
    return (F.when(t == RANGE, n >= 24)
            .when(t == RANGE_RATE, (n == 16) | (n >= 20))
            .when(t == ANGLE, n >= 23)
            .otherwise(F.lit(False)))


def raw_payload() -> Column:
    return F.coalesce(F.col("payload_type") == RAW_PAYLOAD, F.lit(False))


def known_type() -> Column:
    return F.coalesce(_type().isin(KNOWN_TYPES), F.lit(False))


def decodable() -> Column:
    return raw_payload() & known_type() & F.coalesce(long_enough(), F.lit(False))


def reject_reason() -> Column:
    """``'payload_type'`` for a payload that is not raw data, ``'too_short'`` for a
    known type whose payload can't hold its layout, else null."""
    return (F.when(~raw_payload(), F.lit("payload_type"))
            .when(known_type() & ~F.coalesce(long_enough(), F.lit(False)), F.lit("too_short")))


def variant() -> Column:
    v = F.lit("raw")
    for code, name in reversed(list(VARIANTS.items())):
        v = F.when(decodable() & (_type() == code), F.lit(name)).otherwise(v)
    return v


def payload_check(frames: DataFrame) -> DataFrame:
    return frames.withColumn("reject_reason", F.when(~raw_payload(), F.lit("payload_type")))


def sample_time(head_time: Column, ticks: Column) -> Column:
    """Midnight UTC of the header's day plus the payload time field, in ticks of
    0.1 ms, floored to whole milliseconds."""
    us = F.unix_micros(head_time)
    midnight = us - F.pmod(us, F.lit(86_400_000_000))
    return F.timestamp_micros(midnight + F.floor(ticks / 10) * 1000)


def _with_hex(frames: DataFrame) -> DataFrame:
    return frames.withColumn("_hex", F.hex("payload"))


def _fields(layout) -> dict[str, Column]:
    fmt, names = layout
    return B.unpack(F.col("payload"), fmt, names, "little", hex_col=F.col("_hex"))


def range_columns() -> dict[str, Column]:
    f = _fields(RANGE_LAYOUT)
    st = B.status_fields(F.col("payload"), 2, RANGE_STATUS)
    return {
        "sample_time": sample_time(F.col("head.time"), f["time"]),
        "distance": f["distance"],
        "delta_t": F.when(st["fm"] == SPREAD_SPECTRUM_TWO, f["delta_t_raw"]).otherwise(F.lit(0)).cast("bigint"),
        "snr": f["snr"],
        "fm": st["fm"],
    }


def range_rate_columns() -> dict[str, Column]:
    short = _fields(RANGE_RATE_SHORT)
    long_ = _fields(RANGE_RATE_LONG)
    is_short = _len() == 16
    st = B.status_fields(F.col("payload"), 2, RANGE_RATE_STATUS)
    diff = F.when(is_short, short["frequency_diff_raw"]).otherwise(long_["frequency_diff_raw"])
    return {
        "sample_time": sample_time(F.col("head.time"), short["time"]),
        "speed": short["speed"],
        "frequency_diff": F.when(st["fm"] == SPREAD_SPECTRUM_TWO, diff).otherwise(F.lit(0)).cast("bigint"),
        "snr": F.when(is_short, short["snr"]).otherwise(long_["snr"]),
        "fm": st["fm"],
    }


def angle_columns() -> dict[str, Column]:
    f = _fields(ANGLE_LAYOUT)
    return {
        "sample_time": sample_time(F.col("head.time"), f["time"]),
        "a": f["a"], "e": f["e"],
        "delt_a1": f["delt_a1"], "delt_e1": f["delt_e1"],
        "delt_a2": f["delt_a2"], "delt_e2": f["delt_e2"],
        "snr": f["snr"],
    }


def _decode(frames: DataFrame, code: int, columns, keep: list[str]) -> DataFrame:
    valid = frames.filter((_type() == code) & raw_payload() & long_enough())
    cols = columns()
    return _with_hex(valid).select(*keep, *[c.alias(n) for n, c in cols.items()])


def decode_range(frames: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Range samples: ``sample_time, distance`` (mm), ``delta_t, snr, fm``."""
    return _decode(frames, RANGE, range_columns, keep or ["seq"])


def decode_range_rate(frames: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Range-rate samples, short (16-byte) or long (20+) layout: ``speed`` (mm/s) and more."""
    return _decode(frames, RANGE_RATE, range_rate_columns, keep or ["seq"])


def decode_angle(frames: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Angle samples: azimuth ``a`` and elevation ``e`` in 1e-4 degree, deltas, SNR."""
    return _decode(frames, ANGLE, angle_columns, keep or ["seq"])


def with_sample_time(frames: DataFrame) -> DataFrame:
    """Sample time of every decodable frame (null for the rest)."""
    range_ticks = B.unpack(F.col("payload"), "HI", ["status", "time"])["time"]
    angle_ticks = B.unpack(F.col("payload"), "BI", ["status", "time"])["time"]
    ticks = F.when(_type() == ANGLE, angle_ticks).otherwise(range_ticks)
    return frames.withColumn("sample_time", F.when(decodable(), sample_time(F.col("head.time"), ticks)))


def status_bits(frames: DataFrame) -> DataFrame:
    """Named status bit fields of every decodable frame; fields its type lacks are null."""
    specs = {RANGE: (2, RANGE_STATUS), RANGE_RATE: (2, RANGE_RATE_STATUS), ANGLE: (1, ANGLE_STATUS)}
    per_type = {code: B.status_fields(F.col("payload"), n, spec) for code, (n, spec) in specs.items()}
    cols = []
    for name in STATUS_COLUMNS:
        expr = F.lit(None).cast("int")
        for code, fields in per_type.items():
            if name in fields:
                expr = F.when(_type() == code, fields[name]).otherwise(expr)
        cols.append(expr.alias(name))
    return frames.filter(decodable()).select("seq", *cols)


def _struct(columns) -> Column:
    return F.struct(*[c.alias(n) for n, c in columns().items()])


def dispatch(frames: DataFrame) -> DataFrame:
    """Each frame with its payload replaced by the decoded variant chosen by type.

    ``variant`` is ``range``, ``range_rate``, ``angle`` or ``raw``; one of the
    struct columns ``range``, ``range_rate``, ``angle`` is set for a decoded
    frame, and ``payload`` is kept only for ``raw`` frames.
    """
    df = _with_hex(frames).withColumn("variant", variant())
    df = df.select(
        "*",
        F.when(F.col("variant") == "range", _struct(range_columns)).alias("range"),
        F.when(F.col("variant") == "range_rate", _struct(range_rate_columns)).alias("range_rate"),
        F.when(F.col("variant") == "angle", _struct(angle_columns)).alias("angle"),
    ).drop("_hex")
    return df.withColumn("payload", F.when(F.col("variant") == "raw", F.col("payload")))


def error_events(frames: DataFrame) -> DataFrame:
    """One error event per bad frame: a payload that is not raw data, or a known
    type whose payload is too short. ``spacecraft, source, bid, error_count``."""
    return (frames.withColumn("reject_reason", reject_reason())
            .filter(F.col("reject_reason").isNotNull())
            .select("seq", F.col("head.spacecraft").alias("spacecraft"),
                    F.col("head.source").alias("source"), F.col("head.type").alias("bid"),
                    F.lit(1).cast("bigint").alias("error_count")))


def error_statistics(errors: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Error counts by spacecraft, source and data type (plus any extra ``keys``).

    Counts distinct error ``seq``: the first aggregation removes archive copies
    (partial aggregation runs map-side), the second sums per key, again with a
    map-side partial aggregate, so a hot station never lands in one task whole.
    """
    keys = ["spacecraft", "source", "bid"] + (keys or [])
    return (errors.groupBy(*keys, "seq").agg(F.lit(1).alias("one"))
            .groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("error_count")))


def record_key() -> Column:
    """Decimal source, ``_``, decimal spacecraft and flag with nothing between
    the last two (so distinct frames can share a key; never group on it)."""
    h = F.col("head")
    return F.concat(h["source"].cast("string"), F.lit("_"),
                    h["spacecraft"].cast("string"), h["flag"].cast("string"))


def out_topic() -> Column:
    topic = F.lit(ERROR_TOPIC)
    for code, name in TOPIC_BY_TYPE.items():
        topic = F.when(_type() == code, F.lit(name)).otherwise(topic)
    prefix = F.when(F.coalesce(F.col("head.transfer_type") == SIMULATED, F.lit(False)),
                    F.lit(SIMULATED_PREFIX)).otherwise(F.lit(""))
    return F.concat(prefix, topic)
