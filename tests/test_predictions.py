"""Prediction replies, series replacement and the as-of residual join."""

import datetime as dt

from pyspark.sql import functions as F

from skylark.operators import predictions as P
from skylark.operators.joins import interval_join

T0 = dt.datetime(2026, 3, 4, 0, 0, 0)


def doc(sat, station, points):
    body = "".join(f"<point><time>{t}</time><range>{r}</range><rangeRate>{rr}</rangeRate>"
                   f"<azimuth>{az}</azimuth><elevation>{el}</elevation></point>" for t, r, rr, az, el in points)
    return (f"<?xml version=\"1.0\"?><prediction><satellite><satID>{sat}</satID>"
            f"<stationName>{station}</stationName></satellite><data>{body}</data></prediction>")


def test_parse_validity_and_epoch_dedupe(spark):
    good = doc(" 50000 ", "GS07\t", [("2026-03-04T00:00:00Z", 1, 0, 359, 10), ("2026-03-04T00:00:10Z", 2, 0, 1, 11),
                                       ("2026-03-04T00:00:00Z", 5, 0, 358, 12)])
    rows = [(1, T0, good), (2, T0, doc("1", "x", [])), (3, T0, good[:80]), (4, T0, doc("1", "x", [("bad", 1, 1, 1, 1)])),
            (5, T0, None)]
    parsed = P.parse_replies(spark.createDataFrame(rows, "seq bigint, received_at timestamp, data_str string"))
    valid = {r.seq: r.valid for r in parsed.collect()}
    assert valid == {1: True, 2: False, 3: False, 4: False, 5: False}
    first = parsed.filter("seq = 1").first()
    assert (first.sat_id, first.station_name) == ("50000", "GS07")
    pts = P.dedupe_epochs(parsed).orderBy("epoch").collect()
    assert [(p.epoch.second, p.range) for p in pts] == [(0, 5.0), (10, 2.0)]


def _versions(spark, rows):
    schema = ("spacecraft bigint, source bigint, version bigint, received_at timestamp, "
              "points array<struct<pos int, epoch timestamp, range double, range_rate double, azimuth double, "
              "elevation double, time_text string>>")
    return spark.createDataFrame(rows, schema)


def pt(sec, rng, az):
    return (0, T0 + dt.timedelta(seconds=sec), float(rng), 0.0, float(az), 0.0, None)


def test_latest_series_replaces_whole_series(spark):
    v = _versions(spark, [(1, 2, 10, T0, [pt(0, 1.0, 0), pt(10, 1.0, 0), pt(20, 1.0, 0)]),
                          (1, 2, 11, T0 + dt.timedelta(hours=1), [pt(5, 2.0, 0)]),
                          (3, 4, 12, T0, [pt(0, 3.0, 0)])])
    table = {(r.spacecraft, r.version, r.epoch) for r in P.latest_series(v).collect()}
    assert table == {(1, 11, T0 + dt.timedelta(seconds=5)), (3, 12, T0)}


def test_interpolation_and_azimuth_wrap(spark):
    v = _versions(spark, [(1, 2, 10, T0, [pt(0, 100.0, 359.0), pt(10, 200.0, 1.0), pt(60, 300.0, 5.0)])])
    samples = spark.createDataFrame(
        [(1, T0 + dt.timedelta(seconds=5)), (2, T0 + dt.timedelta(seconds=10)), (3, T0 + dt.timedelta(seconds=30)),
         (4, T0 + dt.timedelta(seconds=60)), (5, T0 - dt.timedelta(seconds=1))],
        "seq bigint, sample_time timestamp").withColumn("series_version", F.lit(10).cast("bigint"))
    got = {r.seq: (r.pred_range, r.pred_azimuth) for r in P.predict_at(samples, v).collect()}
    assert got[1][0] == 150.0 and abs(P_wrap(got[1][1])) < 1e-9
    assert got[2] == (200.0, 1.0)
    assert got[3] == (None, None)          # neighbours 50 s apart: no interpolation
    assert got[4] == (300.0, 5.0)          # the last point matches exactly
    assert got[5] == (None, None)          # no extrapolation


def P_wrap(x):
    return ((x + 180.0) % 360.0) - 180.0


def test_interval_join_matches_brute_force(spark):
    import random
    rnd = random.Random(3)
    ivs, probes = [], []
    for key in range(3):
        t = T0
        for v in range(6):
            t = t + dt.timedelta(hours=rnd.choice([1, 20, 70]))
            ivs.append((key, v, t))
    for i in range(300):
        probes.append((i, rnd.randrange(4), T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))))
    iv = spark.createDataFrame(ivs, "k bigint, v bigint, start timestamp")
    from pyspark.sql import Window
    iv = iv.withColumn("end", F.lead("start").over(Window.partitionBy("k").orderBy("start")))
    pr = spark.createDataFrame(probes, "seq bigint, k bigint, ts timestamp")
    got = {r.seq: r.v for r in interval_join(pr, iv, ["k"], "ts", "start", "end").collect()}
    want = {}
    for seq, k, ts in probes:
        cands = [(s, v) for kk, v, s in ivs if kk == k and s <= ts]
        want[seq] = max(cands)[1] if cands else None
    assert got == want


def test_previous_method_and_gap(spark):
    v = _versions(spark, [(1, 2, 10, T0, [pt(0, 100.0, 10.0), pt(10, 200.0, 20.0), pt(60, 300.0, 30.0)])])
    samples = spark.createDataFrame(
        [(1, T0 + dt.timedelta(seconds=5)), (2, T0 + dt.timedelta(seconds=45)),
         (3, T0 + dt.timedelta(seconds=61)), (4, T0 + dt.timedelta(seconds=95))],
        "seq bigint, sample_time timestamp").withColumn("series_version", F.lit(10).cast("bigint"))
    got = {r.seq: r.pred_range for r in P.predict_at(samples, v, method="previous", max_gap_seconds=30).collect()}
    assert got == {1: 100.0, 2: None, 3: 300.0, 4: None}
    wide = {r.seq: r.pred_range for r in P.predict_at(samples, v, max_gap_seconds=60).collect()}
    assert wide[2] == 200.0 + 100.0 * 35 / 50 and wide[3] is None


def test_decode_records_marks_truncated(spark):
    from skylark.functions import binary as B
    df = spark.createDataFrame([(bytearray(bytes.fromhex("0100")),), (bytearray(bytes.fromhex("010002")),)], "b binary")
    rows = B.decode_records(df, "b", "HH", ["x", "y"]).orderBy(F.length("b")).collect()
    assert [(r.x, r.y, r.reject_reason) for r in rows] == [(1, None, None), (None, None, "truncated")]
    enc = B.encode_records(spark.createDataFrame([(1, 2)], "x int, y int"), ["x", "y"], "HH", "big").first()
    assert bytes(enc.record).hex() == "00010002"


def test_residuals_do_not_depend_on_the_join_strategy(spark, small_dir):
    """Large predictions are joined by shuffling; the result is that of the broadcast join."""
    from skylark.plans import predictions
    want = sorted(map(str, predictions.range_residuals(spark, small_dir).collect()))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert sorted(map(str, predictions.range_residuals(spark, small_dir).collect())) == want
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_one_bad_field_does_not_spoil_a_reply(spark):
    from skylark.operators import predictions as P
    # Made-up replies: a distance that is no number; one readable and one unreadable time.
    xml = ("<prediction><satellite><satID>1</satID><stationName>a</stationName></satellite><data>"
           "<point><time>{}</time><range>{}</range></point><point><time>2026-03-02T00:00:10Z</time><range>5</range></point></data></prediction>")
    rows = [(1, xml.format("2026-03-02T00:00:00Z", "n/a")), (2, xml.format("soon", "4")), (3, "<prediction><data>")]
    got = P.parse_replies(spark.createDataFrame(rows, "seq long, data_str string").selectExpr("*", "current_timestamp() as received_at"))
    assert {r["seq"]: (r["valid"], r["usable"]) for r in got.collect()} == {1: (True, True), 2: (False, True), 3: (False, False)}


def test_version_intervals_across_days(spark):
    day = dt.timedelta(days=1)
    rows = [(1, 2, 10, T0, []), (1, 2, 11, T0 + dt.timedelta(hours=2), []), (1, 2, 12, T0 + 3 * day, []),
            (1, 2, 13, T0 + 3 * day, []), (3, 4, 20, T0, [])]
    iv = {r.version: (r.valid_from, r.valid_to) for r in P.version_intervals(_versions(spark, rows)).collect()}
    assert iv == {10: (T0, T0 + dt.timedelta(hours=2)), 11: (T0 + dt.timedelta(hours=2), T0 + 3 * day),
                  13: (T0 + 3 * day, None), 20: (T0, None)}
