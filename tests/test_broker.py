"""Broker records against a plain reader of single messages, and frames sent back to the broker."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skylark.plans import broker
from skylark.sources import envelope as E
from skylark.sources.tables import read_table

EPOCH = dt.datetime(1970, 1, 1)


def records(base_dir):
    return {r["seq"]: r for r in pq.read_table(f"{base_dir}/broker_records.parquet").to_pylist()}.values()


def test_replayed_frames_come_back_unchanged(spark, small_dir):
    sent = broker.frame_replay_job(spark, small_dir).persist()
    for table, column in (("tracking_frames", "payload"), ("telemetry_frames", "packages")):
        frames = {r["seq"]: r.asDict(recursive=True) for r in read_table(spark, small_dir, table).collect()}
        mine = sent.where(F.col("source_table") == table)
        assert sorted(r["seq"] for r in mine.select("seq").collect()) == sorted(frames)
        kind = broker.FRAME_TABLES[table][0]
        assert {r["seq"] for r in mine.where("reject_reason is not null").collect()} == {s for s, r in frames.items() if r["payload_type"] != kind}
        known = mine.where("reject_reason is null").withColumn("topic", F.lit(E.FRAME_TOPICS[0]))
        for back in E.typed_records(known).collect():
            frame, back = frames[back["seq"]], back.asDict(recursive=True)
            number = lambda v: {k: v or 0 if k != "time" else v for k, v in v.items()}
            assert back["head"] == number(frame["head"])
            text = lambda p: [{"params": [{k: v or ("" if k != "id" else 0) for k, v in q.items()} for q in x["params"] or []]} for x in p or []]
            assert back[column] == (text(frame[column]) if column == "packages" else frame[column] or b"")
            assert back["record_key"] == "{source}_{spacecraft}{flag}".format(**number(frame["head"]))
