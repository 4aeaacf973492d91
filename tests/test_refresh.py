"""Ids from maps that notices reload, against the rule applied to one reply at a time."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skylark.plans import predictions, streams
from skylark.streaming import refresh

KINDS = {"satellites": ("satellite_ids", (3, 4)), "devices": ("device_ids", (1, 2))}


def plain(base_dir, seqs):
    """seq -> (satellites_version, devices_version, spacecraft, source) for replies that name a satellite and a station."""
    read = lambda name: pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()
    config, notices = read("config_docs"), read("change_notices")
    fetched = {}
    for doc in config:
        fetched[doc["version"]] = min(doc["fetched_at"], fetched.get(doc["version"], doc["fetched_at"]))
    maps = {(d["version"], d["endpoint"]): {e["name"]: int(e["id"], 16) for e in json.loads(d["body"])["data"] if e}
            for d in config if d["endpoint"] in ("satellite_ids", "device_ids")}
    out = {}
    for reply in read("prediction_replies"):
        if reply["seq"] not in seqs:
            continue
        used, ids = [], []
        for mark, (endpoint, types) in zip(("satID", "stationName"), KINDS.values()):
            times = [n["received_at"] for n in notices if n["notice_type"] in types and n["received_at"] <= reply["received_at"]]
            known = [v for v, t in fetched.items() if times and t <= max(times)]
            used.append(max(known) if known else min(fetched))
            name = reply["data_str"].split(f"<{mark}>")[1].split("<")[0].strip()
            ids.append(maps[used[-1], endpoint].get(name))
        out[reply["seq"]] = (*used, *ids)
    return out


def rows(df):
    return {r["seq"]: tuple(r)[1:] for r in df.collect()}


def test_ids_match_the_rule(spark, mid_dir):
    got = rows(streams.prediction_id_refresh_job(spark, mid_dir))
    assert got == plain(mid_dir, got)
    assert set(got) == {r["seq"] for r in predictions.resolve_prediction_ids(spark, mid_dir).collect()}
    assert len({r[:2] for r in got.values()}) > 1


@pytest.mark.parametrize("notices_first", [True, False])
def test_order_of_reading_makes_no_difference(spark, mid_dir, scratch, notices_first):
    source = f"{scratch}/src"
    os.makedirs(source)
    pq.write_table(pq.read_table(f"{mid_dir}/config_docs.parquet"), f"{source}/config_docs.parquet")
    slices = []
    for table in ("change_notices", "prediction_replies"):
        data = pq.read_table(f"{mid_dir}/{table}.parquet").sort_by([("received_at", "descending")])
        half = data.num_rows // 2
        slices.append([(table, 1, data.slice(0, half)), (table, 2, data.slice(half))])
    for table, part, data in sum(slices if notices_first else slices[::-1], []):
        pq.write_table(data, f"{source}/{table}-{part}.parquet")
        other = "prediction_replies" if table == "change_notices" else "change_notices"
        if not any(f.startswith(other) for f in os.listdir(source)):
            pq.write_table(pa.Table.from_pylist([], schema=slices[0 if other == "change_notices" else 1][0][2].schema), f"{source}/{other}-0.parquet")
        refresh.run_prediction_ids(spark, source, f"{scratch}/out")
    got = rows(refresh.read_prediction_ids(spark, f"{scratch}/out"))
    assert got == plain(mid_dir, got) and len(got) > 10
    # Only versions that a notice put into use were loaded.
    loaded = {tuple(r) for r in spark.read.parquet(f"{scratch}/out/maps").select("map", "version").distinct().collect()}
    assert loaded >= {("satellites", v[0]) for v in got.values()} | {("devices", v[1]) for v in got.values()}
