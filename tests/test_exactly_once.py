"""Records that arrive late, repeatedly or in any order count once."""

import pytest
from pyspark.sql import functions as F

from skylark.operators import telemetry as TM
from skylark.operators import tracking as TR
from skylark.sources import config as C
from skylark.sources.tables import read_table
from skylark.streaming import jobs as J


def land(frames, folder):
    """Adds a slice to the table, which is a folder of files."""
    frames.write.mode("append").parquet(f"{folder}/tracking_frames.parquet")


@pytest.fixture()
def slices(spark, small_dir):
    frames = read_table(spark, small_dir, "tracking_frames").dropDuplicates(["seq"])
    a, b = frames.approxQuantile("seq", [0.33, 0.66], 0.01)
    return frames, [frames.where(F.col("seq") > b), frames.where(F.col("seq").between(a, b)), frames.where(F.col("seq") < a)]


def test_newest_first_with_copies(spark, slices, scratch):
    frames, parts = slices
    for part in [*parts, parts[0], parts[2].limit(50)]:  # the last two arrive again, long after the first copy
        land(part, f"{scratch}/in")
        J.run_station_traffic(spark, f"{scratch}/in", f"{scratch}/out")
        J.run_hourly_errors(spark, f"{scratch}/in", f"{scratch}/out")
        J.run_topic_sink(spark, f"{scratch}/in", f"{scratch}/out")
    assert J.read_station_traffic(spark, f"{scratch}/out").agg(F.sum("frames")).first()[0] == frames.count()
    errors = frames.where(TR.reject_reason().isNotNull()).count()
    assert J.read_hourly_errors(spark, f"{scratch}/out").agg(F.sum("error_count")).first()[0] == errors
    topics = spark.read.parquet(f"{scratch}/out/topics")
    assert topics.count() == topics.select("seq").distinct().count() == frames.count()


def test_topics_without_rows_can_be_read(spark, small_dir, scratch):
    read_table(spark, small_dir, "config_docs").write.parquet(f"{scratch}/in/config_docs.parquet")
    uplink = read_table(spark, small_dir, "uplink_frames").where("head.type = 2 and payload_type = 'ttc.RawData'")
    uplink.write.parquet(f"{scratch}/in/uplink_frames.parquet")
    J.run_outbound_gateway(spark, f"{scratch}/in", f"{scratch}/out")
    assert J.read_outbound_gateway(spark, f"{scratch}/out").where("reject_reason is not null").count() == 0


def test_version_fetched_out_of_order(spark):
    docs = spark.sql("""select * from values (1, timestamp'2026-01-01'), (2, timestamp'2026-01-05'), (4, timestamp'2026-01-07'),
                        (3, timestamp'2026-01-09') as t(version, fetched_at)""")
    rows = spark.sql("select explode(sequence(timestamp'2025-12-31', timestamp'2026-01-11', interval 2 days)) as received_at")
    got = [r["config_version"] for r in C.with_config_version(rows, docs).orderBy("received_at").collect()]
    assert got == [1, 1, 1, 2, 4, 4]


def test_handler_on_a_reading_that_is_no_flag(spark):
    frames = spark.sql("""select named_struct('spacecraft', 1L, 'source', 2L, 'destination', 3L, 'type', 4L, 'flag', 5, 'transfer_type', 0,
        'time', timestamp'2026-01-01') head, array(named_struct('params', array(named_struct('id', 1L, 'code', 'A', 'value_number', 1e15D,
        'value_label', cast(null as string), 'value', '1')))) packages""")
    rules = spark.sql("select 1L spacecraft, 'A' code, 'set_flag' action, cast(null as double) argument")
    assert TM.apply_handlers(frames, rules).count() == 1
