"""Broker records and the messages inside them.

A record's topic says which message its value is: a frame, a change notice or a
prediction reply. A frame wraps its payload together with the name of the
payload's type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.sources import messages as M

FRAME_TOPICS = ["tt_raw_actual", "tt_raw_delay", "tt_raw_simulate", "tm_raw_actual", "tm_raw_delay", "tm_raw_simulate"]
NOTICE_TOPIC = "cfg_notice"
REPLY_TOPIC = "orbit_reply"
TYPE_PREFIX = "type.googleapis.com/"
RAW, TELEMETRY = "ttc.RawData", "ttc.TelemeterFrame"


def open_records(records: DataFrame) -> DataFrame:
    """``records`` with their messages: ``frame``, ``notice`` or ``reply``, and ``unreadable`` if there is none.

    A frame without a head or payload counts as unreadable, and so does every
    record of a topic that is not known.
    """
    def of(topics: list[str], message: dict) -> Column:
        return M.read_message(F.when(F.col("topic").isin(topics), F.col("value")), message)

    opened = records.select("*", of(FRAME_TOPICS, M.FRAME).alias("frame"), of([NOTICE_TOPIC], M.CHANGE_NOTICE).alias("notice"),
                            of([REPLY_TOPIC], M.PREDICTION_REPLY).alias("reply"))
    readable = (F.col("frame.head").isNotNull() & F.col("frame.payload").isNotNull()) | F.col("notice").isNotNull() | F.col("reply").isNotNull()
    return opened.withColumn("unreadable", ~readable)


def frame_key(head: Column) -> Column:
    """Source, an underscore, spacecraft and flag in decimal; what is null counts as 0."""
    part = lambda name: F.coalesce(head[name], F.lit(0)).cast("string")
    return F.concat(part("source"), F.lit("_"), part("spacecraft"), part("flag"))


def audit(records: DataFrame) -> DataFrame:
    """Gaps, unreadable values and wrong keys per topic partition.

    Copies of a record are equal, so values are judged before copies are
    dropped and only a few numbers per record are shuffled.
    """
    key_fits = F.col("key") == F.encode(frame_key(F.col("frame.head")), "UTF-8")
    judged = open_records(records).select(
        "seq", "topic", "kafka_partition", "kafka_offset", F.col("unreadable").cast("int").alias("unreadable"),
        (~F.col("unreadable") & F.col("frame").isNotNull() & ~F.coalesce(key_fits, F.lit(False))).cast("int").alias("wrong_key"))
    first, last = F.min("kafka_offset"), F.max("kafka_offset")
    return (judged.dropDuplicates(["seq"]).groupBy("topic", "kafka_partition")
            .agg(F.count(F.lit(1)).alias("records"), first.alias("first_offset"), last.alias("last_offset"),
                 (last - first + 1 - F.count_distinct("kafka_offset")).alias("missing"),
                 F.sum("unreadable").alias("unreadable"), F.sum("wrong_key").alias("wrong_key")))


def typed_records(records: DataFrame) -> DataFrame:
    """Every record as typed columns, or with the reason why it can't be used.

    Columns of other kinds of message are null; a rejected record keeps only
    its broker columns.
    """
    opened = (open_records(records)
              .withColumn("payload_type", F.substring_index("frame.payload.type_url", "/", -1)))

    def payload(kind: str, message: dict) -> Column:
        return M.read_message(F.when(~F.col("unreadable") & (F.col("payload_type") == kind), F.col("frame.payload.value")), message)

    opened = opened.withColumn("raw", payload(RAW, M.RAW_DATA)).withColumn("telemetry", payload(TELEMETRY, M.TELEMETER_FRAME))
    known = F.col("topic").isin(*FRAME_TOPICS, NOTICE_TOPIC, REPLY_TOPIC)
    reason = (F.when(~F.coalesce(known, F.lit(False)), "topic").when(F.col("unreadable"), "unreadable")
              .when(F.col("frame").isNotNull() & F.col("raw").isNull() & F.col("telemetry").isNull(), "payload"))
    typed = opened.withColumn("reject_reason", reason)
    good = lambda c: F.when(F.col("reject_reason").isNull(), c)
    head, time = F.col("frame.head"), F.col("frame.head.time")
    micros = F.try_add(F.try_multiply(time["seconds"], F.lit(1_000_000)), F.floor(time["nanos"] / 1000))
    whole_head = F.struct(*(head[c].alias(c) for c in M.HEAD if c != "time"), F.timestamp_micros(micros).alias("time"))
    return typed.select(
        *[c for c in records.columns if c not in ("key", "value")], "reject_reason",
        good(F.when(head.isNotNull(), whole_head)).alias("head"), good(F.col("payload_type")).alias("payload_type"),
        good(F.col("raw.value")).alias("payload"), good(F.col("telemetry.packages")).alias("packages"),
        good(F.col("notice.type")).alias("notice_type"), good(F.col("reply.data_str")).alias("data_str"))


def frame_value(payload: str) -> Column:
    """The frame message of a row with ``head`` and ``payload`` (:data:`RAW`) or ``packages`` (:data:`TELEMETRY`)."""
    head, micros = F.col("head"), F.unix_micros("head.time")
    time = F.when(micros.isNotNull(), F.struct(F.floor(micros / 1_000_000).alias("seconds"), (F.pmod(micros, F.lit(1_000_000)) * 1000).cast("int").alias("nanos")))
    whole_head = F.when(head.isNotNull(), F.struct(*(head[c].alias(c) for c in M.HEAD if c != "time"), time.alias("time")))
    inner = (M.write_message(F.struct(F.col("payload").alias("value")), M.RAW_DATA) if payload == RAW
             else M.write_message(F.struct("packages"), M.TELEMETER_FRAME))
    wrapped = F.struct(F.lit(TYPE_PREFIX + payload).alias("type_url"), inner.alias("value"))
    return M.write_message(F.struct(whole_head.alias("head"), wrapped.alias("payload")), M.FRAME)


def frame_records(frames: DataFrame, payload: str) -> DataFrame:
    """Frames as broker records: ``seq``, ``topic``, ``record_key``, ``value``, ``reject_reason``.

    A frame whose payload type is not the one named has no value and is rejected.
    """
    fits = F.coalesce(F.col("payload_type") == payload, F.lit(False))
    return frames.select(
        "seq", "topic", F.when(fits, frame_key(F.col("head"))).alias("record_key"),
        F.when(fits, frame_value(payload)).alias("value"), F.when(~fits, "payload_type").alias("reject_reason"))
