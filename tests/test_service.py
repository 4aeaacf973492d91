"""The tracking service takes up rows while it runs, and a stop in between changes nothing."""

import os
import threading

import pyarrow as pa
import pyarrow.parquet as pq

from skylark.plans import predictions, streams, tracking
from skylark.streaming.service import ERROR_TOPIC, REQUEST_TOPIC, TrackingService, published

TABLES = ["scheduling_notices", "prediction_replies", "tracking_frames"]


def counts(df):
    return {r["out_topic"]: (r["records"], r["with_series"]) for r in df.collect()}


def batch_result(spark, base_dir):
    """What must be published, from the batch queries."""
    series = {r["seq"] for r in predictions.attach_series(spark, base_dir).where("series_version is not null").collect()}
    out = {}
    for r in tracking.route_tracking(spark, base_dir).collect():
        records, with_series = out.get(r["out_topic"], (0, 0))
        out[r["out_topic"]] = (records + 1, with_series + (r["seq"] in series))
    out[ERROR_TOPIC] = (tracking.error_events(spark, base_dir).count(), 0)
    out[REQUEST_TOPIC] = (streams.prediction_request_job(spark, base_dir).count(), 0)
    return out


def test_all_rows_at_the_start(spark, small_dir):
    assert counts(streams.tracking_service_job(spark, small_dir)) == batch_result(spark, small_dir)


def test_rows_that_arrive_while_it_runs_and_after_a_restart(spark, small_dir, scratch):
    source, out = f"{scratch}/src", f"{scratch}/out"
    os.makedirs(source)
    pq.write_table(pq.read_table(f"{small_dir}/config_docs.parquet"), f"{source}/config_docs.parquet")
    tables = {t: pq.read_table(f"{small_dir}/{t}.parquet") for t in TABLES}
    times = sorted(tables["tracking_frames"].column("received_at").to_pylist())
    cuts = [times[0], times[len(times) // 3], times[2 * len(times) // 3], None]

    def arrive(part):
        for name, table in tables.items():
            received = table.column("received_at").to_pylist()
            rows = [i for i, t in enumerate(received) if (part == 0 or t >= cuts[part]) and (part == 2 or t < cuts[part + 1])]
            pq.write_table(table.take(pa.array(rows, pa.int64())), f"{scratch}/{name}")
            os.rename(f"{scratch}/{name}", f"{source}/{name}-{part}.parquet")

    arrive(0)
    service = TrackingService(spark, source, out, interval="1 second").start()
    service.catch_up()
    arrive(1)
    service.catch_up()
    told = threading.Event()
    told.set()
    service.run_until(told.is_set)
    arrive(2)
    service = TrackingService(spark, source, out, interval="1 second").start()
    service.catch_up()
    service.stop()
    assert counts(published(spark, out)) == batch_result(spark, small_dir)
