"""Streaming jobs: batch and stream agree, restarts resume, replays add nothing,
and a new configuration applies only to later micro-batches."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skylark.plans import predictions as PP
from skylark.plans import streams, telemetry
from skylark.streaming import jobs as J
from skylark.streaming import sinks as S


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_telemetry_stream_matches_batch(spark, small_dir):
    stream = streams.telemetry_job(spark, small_dir)
    batch = telemetry.telemetry_outcomes(spark, small_dir)
    cols = ("seq", "outcome", "out_topic", "n_params")
    assert rows_of(stream, *cols) == rows_of(batch, *cols)


def test_prediction_table_survives_restart(spark, small_dir):
    resumed = streams.prediction_restart_resume(spark, small_dir)
    batch = PP.latest_series(spark, small_dir)
    cols = ("spacecraft", "source", "epoch", "version")
    assert rows_of(resumed, *cols) == rows_of(batch, *cols)


def test_replayed_batch_adds_nothing(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "seq bigint, v string")
    S.write_batch(df, f"{scratch}/t", 0)
    S.write_batch(df, f"{scratch}/t", 0)
    S.write_batch(df.limit(1), f"{scratch}/t", 1)
    assert spark.read.parquet(f"{scratch}/t").count() == 3


def test_keyed_log_keeps_latest(spark, scratch):
    S.upsert(spark.createDataFrame([(1, 10), (2, 20)], "k bigint, v bigint"), f"{scratch}/k", 0)
    S.upsert(spark.createDataFrame([(1, 11)], "k bigint, v bigint"), f"{scratch}/k", 1)
    got = rows_of(S.latest_per_key(spark.read.parquet(f"{scratch}/k"), ["k"]), "k", "v")
    assert got == [(1, 11), (2, 20)]


def test_config_switch_applies_to_later_batches_only(spark, small_dir, scratch):
    import os
    out = f"{scratch}/out"
    scratch = f"{scratch}/src"
    os.makedirs(scratch)
    frames = pq.read_table(f"{small_dir}/telemetry_frames.parquet").to_pandas()
    config = pq.read_table(f"{small_dir}/config_docs.parquet")
    frames = frames.sort_values("seq")
    first, second = frames.iloc[:20], frames.iloc[20:40]
    # Only version 1 exists when the first slice is processed.
    v1 = config.filter(config.column("version").to_pandas().eq(1).values)
    pq.write_table(v1, f"{scratch}/config_docs.parquet")
    pq.write_table(pq.read_table(f"{small_dir}/telemetry_frames.parquet").take(first.index.tolist()),
                   f"{scratch}/telemetry_frames-0001.parquet")
    J.run_config_pairing(spark, scratch, out)
    before = rows_of(spark.read.parquet(f"{out}/paired"), "seq", "config_version", "configured")
    # A later snapshot arrives, dated before the second slice was received.
    later = config.to_pandas()
    later = later[later.version <= 2].copy()
    received = second.received_at.min()
    later.loc[later.version == 2, "fetched_at"] = received - dt.timedelta(seconds=1)
    import pyarrow as pa
    pq.write_table(pa.Table.from_pandas(later, schema=config.schema, preserve_index=False),
                   f"{scratch}/config_docs.parquet")
    pq.write_table(pq.read_table(f"{small_dir}/telemetry_frames.parquet").take(second.index.tolist()),
                   f"{scratch}/telemetry_frames-0002.parquet")
    J.run_config_pairing(spark, scratch, out)
    paired = spark.read.parquet(f"{out}/paired")
    first_seqs = set(first.seq)
    assert rows_of(paired.filter(F.col("seq").isin(list(first_seqs))), "seq", "config_version", "configured") == before
    assert {r.config_version for r in paired.filter(~F.col("seq").isin(list(first_seqs))).collect()} == {2}
    assert spark.read.parquet(f"{out}/config_log").select("batch_id").distinct().count() == 2


def test_tracking_job_matches_batch_residuals(spark, small_dir):
    from skylark.streaming.jobs import read_tracking_records
    from skylark.session import run_dir
    out = run_dir(spark, "tracking_test")
    J.run_tracking(spark, small_dir, out)
    rec = read_tracking_records(spark, out).filter("variant = 'range'").select(
        "seq", F.round("range_residual_km", 9).alias("r"))
    batch = PP.range_residuals(spark, small_dir).select("seq", F.round("residual_km", 9).alias("r"))
    assert rows_of(rec, "seq", "r") == rows_of(batch, "seq", "r")


def test_tracking_job_over_two_slices_with_restart(spark, small_dir, scratch):
    import os
    src, out = f"{scratch}/src", f"{scratch}/out"
    os.makedirs(src)
    for t in ("prediction_replies", "config_docs"):
        pq.write_table(pq.read_table(f"{small_dir}/{t}.parquet"), f"{src}/{t}.parquet")
    frames = pq.read_table(f"{small_dir}/tracking_frames.parquet")
    order = frames.column("received_at").to_pandas().sort_values().index.tolist()
    half = len(order) // 2
    pq.write_table(frames.take(order[:half]), f"{src}/tracking_frames-0001.parquet")
    J.run_tracking(spark, src, out)
    pq.write_table(frames.take(order[half:]), f"{src}/tracking_frames-0002.parquet")
    J.run_tracking(spark, src, out)
    rec = J.read_tracking_records(spark, out)
    assert rec.select("batch_id").distinct().count() == 2
    assert rec.count() == rec.select("seq").distinct().count() == frames.to_pandas().seq.nunique()
    got = rec.filter("variant = 'range'").select("seq", F.round("range_residual_km", 9).alias("r"))
    want = PP.range_residuals(spark, small_dir).select("seq", F.round("residual_km", 9).alias("r"))
    assert rows_of(got, "seq", "r") == rows_of(want, "seq", "r")


def _two_slices(small_dir, src, table, reverse=False):
    data = pq.read_table(f"{small_dir}/{table}.parquet")
    order = data.column("received_at").to_pandas().sort_values(ascending=not reverse).index.tolist()
    half = len(order) // 2
    return [(f"{src}/{table}-0001.parquet", data.take(order[:half])),
            (f"{src}/{table}-0002.parquet", data.take(order[half:]))]


def _run_in_slices(small_dir, scratch, tables, run, reverse=False):
    import os
    src, out = f"{scratch}/src", f"{scratch}/out"
    os.makedirs(src)
    for t in ("config_docs", "formulas"):
        pq.write_table(pq.read_table(f"{small_dir}/{t}.parquet"), f"{src}/{t}.parquet")
    slices = [_two_slices(small_dir, src, t, reverse) for t in tables]
    for i in range(2):
        for per_table in slices:
            path, part = per_table[i]
            pq.write_table(part, path)
        run(src, out)
    return out


def test_error_totals_survive_restart(spark, small_dir, scratch):
    from skylark.plans import tracking
    out = _run_in_slices(small_dir, scratch, ["tracking_frames"], lambda s, o: J.run_error_feed(spark, s, o))
    cols = ("spacecraft", "source", "bid", "error_count")
    assert rows_of(J.read_error_totals(spark, out), *cols) == rows_of(tracking.error_statistics(spark, small_dir), *cols)


def test_last_seen_ignores_arrival_order(spark, small_dir, scratch):
    out = _run_in_slices(small_dir, scratch, ["tracking_frames", "telemetry_frames"],
                         lambda s, o: J.run_last_seen(spark, s, o), reverse=True)
    want = streams.spacecraft_last_seen(spark, small_dir)
    cols = ("spacecraft", "last_time", "last_source", "frames")
    assert rows_of(J.read_last_seen(spark, out), *cols) == rows_of(want, *cols)


def test_latest_values_ignore_late_arrivals(spark, small_dir, scratch):
    out = _run_in_slices(small_dir, scratch, ["telemetry_frames"],
                         lambda s, o: J.run_parameter_latest(spark, s, o), reverse=True)
    want = telemetry.parameter_latest_values(spark, small_dir)
    cols = ("spacecraft", "code", "time", "value_number", "value_label", "health")
    assert rows_of(J.read_parameter_latest(spark, out), *cols) == rows_of(want, *cols)


def test_compacted_prediction_log_gives_same_residuals(spark, small_dir, scratch):
    import os
    src, out = f"{scratch}/src", f"{scratch}/out"
    os.makedirs(src)
    pq.write_table(pq.read_table(f"{small_dir}/config_docs.parquet"), f"{src}/config_docs.parquet")
    replies = pq.read_table(f"{small_dir}/prediction_replies.parquet")
    frames = pq.read_table(f"{small_dir}/tracking_frames.parquet")
    cut = sorted(frames.column("received_at").to_pylist())[len(frames) // 2]
    early = [i for i, t in enumerate(frames.column("received_at").to_pylist()) if t < cut]
    late = [i for i, t in enumerate(frames.column("received_at").to_pylist()) if t >= cut]
    pq.write_table(replies, f"{src}/prediction_replies.parquet")
    pq.write_table(frames.take(early), f"{src}/tracking_frames-0001.parquet")
    J.run_tracking(spark, src, out)
    before = J.read_prediction_versions(spark, out).count()
    J.compact_prediction_versions(spark, out, cut)
    assert J.read_prediction_versions(spark, out).count() <= before
    pq.write_table(frames.take(late), f"{src}/tracking_frames-0002.parquet")
    J.run_tracking(spark, src, out)
    got = J.read_tracking_records(spark, out).filter("variant = 'range'").select(
        "seq", F.round("range_residual_km", 9).alias("r"))
    want = PP.range_residuals(spark, small_dir).select("seq", F.round("residual_km", 9).alias("r"))
    assert rows_of(got, "seq", "r") == rows_of(want, "seq", "r")


def test_telemetry_and_gateway_jobs_resume_after_restart(spark, small_dir, scratch):
    from skylark.plans import gateway
    out = _run_in_slices(small_dir, f"{scratch}/t", ["telemetry_frames"], lambda s, o: J.run_telemetry(spark, s, o))
    cols = ("seq", "outcome", "out_topic", "n_params")
    assert rows_of(J.read_telemetry_outcomes(spark, out), *cols) == \
        rows_of(telemetry.telemetry_outcomes(spark, small_dir), *cols)
    out = _run_in_slices(small_dir, f"{scratch}/i", ["inbound_packets"],
                         lambda s, o: J.run_inbound_gateway(spark, s, o))
    assert rows_of(J.read_inbound_gateway(spark, out), "seq", "reject_reason", "head_spacecraft") == \
        rows_of(gateway.inbound_frames(spark, small_dir), "seq", "reject_reason", "head_spacecraft")
    out = _run_in_slices(small_dir, f"{scratch}/o", ["uplink_frames"],
                         lambda s, o: J.run_outbound_gateway(spark, s, o))
    assert rows_of(J.read_outbound_gateway(spark, out), "seq", "reject_reason", "data_protocol", "packet") == \
        rows_of(gateway.outbound_packets(spark, small_dir), "seq", "reject_reason", "data_protocol", "packet")


def test_a_batch_needs_only_the_days_around_it(spark, scratch):
    """Versions chosen from day starts equal those chosen from the whole history, also after late replies."""
    import random

    from skylark.operators import predictions as P
    rng, out = random.Random(6), f"{scratch}/out"
    start = dt.datetime(2026, 3, 2)
    schema = "spacecraft long, source long, version long, received_at timestamp"
    seen = []
    for batch in range(5):
        # Made-up replies of a few keys; each batch brings new days and some late replies.
        rows = [(rng.randrange(3), 1, 100 * batch + i, start + dt.timedelta(hours=rng.randrange(max(0, 72 * batch - 90), 72 * (batch + 1))))
                for i in range(6)]
        seen += rows
        versions = spark.createDataFrame(rows, schema).withColumn("points", F.lit(None).cast(J._VERSIONS_SCHEMA["points"].dataType))
        S.write_batch(versions.withColumn("day", J._day(F.col("received_at"))), f"{out}/prediction_versions", batch, ["day"])
        J._write_day_starts(spark, out, batch)
        heads = P.version_intervals(spark.createDataFrame(seen, schema)).collect()
        for _ in range(4):
            lo = start + dt.timedelta(hours=rng.randrange(72 * (batch + 2)))
            hi = lo + dt.timedelta(hours=rng.randrange(40))
            want = {r["version"] for r in heads if r["valid_from"] <= hi and (r["valid_to"] is None or r["valid_to"] > lo)}
            assert {r["version"] for r in J.versions_between(spark, out, lo, hi).collect()} == want
