"""Reading the archived broker tables, in batch and as streams.

Each stream table is an archive of broker records. The archive can hold the
same record twice as identical rows with the same ``seq``; every job treats
rows sharing ``seq`` as one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HEAD = T.StructType([
    T.StructField("spacecraft", T.LongType()),
    T.StructField("source", T.LongType()),
    T.StructField("destination", T.LongType()),
    T.StructField("type", T.LongType()),
    T.StructField("flag", T.IntegerType()),
    T.StructField("transfer_type", T.IntegerType()),
    T.StructField("time", T.TimestampType()),
])

PARAM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("value_origin", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("health", T.StringType()),
])

_BROKER = [
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
]

SCHEMAS = {
    "tracking_frames": T.StructType(_BROKER + [
        T.StructField("head", HEAD),
        T.StructField("payload_type", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]),
    "uplink_frames": T.StructType(_BROKER + [
        T.StructField("head", HEAD),
        T.StructField("payload_type", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]),
    "telemetry_frames": T.StructType(_BROKER + [
        T.StructField("head", HEAD),
        T.StructField("payload_type", T.StringType()),
        T.StructField("packages", T.ArrayType(T.StructType([
            T.StructField("params", T.ArrayType(PARAM)),
        ]))),
    ]),
    "inbound_packets": T.StructType(_BROKER + [
        T.StructField("data_protocol", T.IntegerType()),
        T.StructField("data_id", T.StringType()),
        T.StructField("transfer_type", T.IntegerType()),
        T.StructField("value", T.BinaryType()),
    ]),
    "prediction_replies": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("data_str", T.StringType()),
    ]),
    "scheduling_notices": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("mission_type", T.StringType()),
        T.StructField("param_json", T.StringType()),
    ]),
    "change_notices": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("notice_type", T.IntegerType()),
    ]),
    "broker_records": T.StructType(_BROKER + [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]),
    "config_docs": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "formulas": T.StructType([
        T.StructField("spacecraft", T.LongType()),
        T.StructField("param_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("labels", T.MapType(T.LongType(), T.StringType())),
    ]),
}

# Tables whose rows can be archived twice under one seq.
ARCHIVED_STREAMS = ["tracking_frames", "telemetry_frames", "inbound_packets",
                    "uplink_frames", "prediction_replies"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


# A job that starts on a long archive takes it in slices of about this size.
MAX_BYTES_PER_TRIGGER = 100 * 2**30


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None, landing: bool = False) -> DataFrame:
    """The same table as a file stream.

    In an archive folder every new file named after the table, and every new
    file in a folder of that name, is a new slice of the broker topic; in a landing folder (``landing=True``) the table has
    its own sub-folder and every new file in it is a new slice.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BYTES_PER_TRIGGER))
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}" + ("" if landing else "*.parquet"))


def one_per_seq(df: DataFrame) -> DataFrame:
    """One row per broker record. Copies under one ``seq`` are identical rows,
    so any of them will do; project to the needed columns first so the
    shuffle on ``seq`` carries only those."""
    return df.dropDuplicates(["seq"])

