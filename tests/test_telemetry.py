"""Telemetry: health branch table, calibration kinds, whole-frame failure, rebuild."""

import datetime as dt
import math

from pyspark.sql import functions as F

from skylark.operators import telemetry as TM
from skylark.operators.episodes import violation_episodes
from skylark.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 1, 0, 0)


def test_health_branch_table(spark):
    rows = [(100.01, 5.0, 100.0, None, "HIGH"), (math.inf, 5.0, 100.0, None, "HIGH"),
            (4.99, 5.0, 100.0, None, "LOW"), (5.0, 5.0, 100.0, None, "NORMAL"),
            (100.0, 5.0, 100.0, None, "NORMAL"), (None, 5.0, 100.0, None, "NORMAL"),
            (math.nan, 5.0, 100.0, None, "NORMAL"), (50.0, 100.0, 5.0, None, "HIGH"),
            (1.0, 5.0, None, "UNCHECKED", "UNCHECKED"), (1.0, None, None, None, None)]
    df = spark.createDataFrame(rows, "v double, lo double, hi double, h string, want string")
    got = df.select(TM.limit_health(F.col("v"), F.col("lo"), F.col("hi"), F.col("h")).alias("g"), "want")
    assert all(r.g == r.want for r in got.collect())


def _frames(spark, packages_by_seq, spacecraft=7):
    rows = [(seq, T0, (spacecraft, 257, 768, 0x00200001, 0, 0, T0), "ttc.TelemeterFrame", pk)
            for seq, pk in packages_by_seq.items()]
    schema = ("seq bigint, received_at timestamp, head struct<spacecraft bigint, source bigint, destination bigint, "
              "type bigint, flag int, transfer_type int, time timestamp>, payload_type string, "
              "packages array<struct<params: array<struct<id bigint, code string, value_origin string, "
              "value string, health string>>>>")
    return spark.createDataFrame(rows, schema)


def _with_lookups(df):
    formulas = F.create_map(
        F.lit(1), F.struct(F.lit("unsigned").alias("kind"), F.lit(None).cast("array<double>").alias("coefficients"),
                           F.lit(None).cast("map<bigint,string>").alias("labels")),
        F.lit(2), F.struct(F.lit("signed").alias("kind"), F.lit(None).cast("array<double>").alias("coefficients"),
                           F.lit(None).cast("map<bigint,string>").alias("labels")),
        F.lit(3), F.struct(F.lit("polynomial").alias("kind"), F.array(F.lit(1.0), F.lit(0.5)).alias("coefficients"),
                           F.lit(None).cast("map<bigint,string>").alias("labels")),
        F.lit(4), F.struct(F.lit("enumeration").alias("kind"), F.lit(None).cast("array<double>").alias("coefficients"),
                           F.create_map(F.lit(1).cast("bigint"), F.lit("ON"), F.lit(2**53 + 1).cast("bigint"), F.lit("ODD"),
                                        F.lit(2**63 - 1).cast("bigint"), F.lit("LAST")).alias("labels")))
    limits = F.create_map(F.lit("A"), F.struct(F.lit(0.0).alias("lower_limit"), F.lit(10.0).alias("upper_limit")))
    return (df.withColumn("formulas", formulas).withColumn("limits", limits)
            .withColumn("configured", F.lit(True)))


def test_calibration_kinds_and_frame_failure(spark):
    def p(i, code, bits):
        return (i, code, bits, None, None)

    frames = _frames(spark, {
        1: [([p(1, "A", "00001100"), p(2, "B", "11111110"), p(3, "C", "00000100"),
              p(4, "D", "00000001"), p(4, "D", "00000010")],), ([],)],
        2: [([p(1, "A", "0001"), p(9, "Z", "00000001")],)],        # id 9 has no formula
        3: [([p(1, "A", "10x0")],)],                                # junk bit text
    })
    done = TM.process_frames(_with_lookups(frames))
    outcomes = {r.seq: r.outcome for r in done.collect()}
    assert outcomes == {1: "processed", 2: "rejected", 3: "rejected"}
    params = {(r.pkg, r.pos): r for r in TM.flatten(done.filter("seq = 1")).collect()}
    assert params[(0, 0)].value_number == 12.0 and params[(0, 0)].health == "HIGH"
    assert params[(0, 1)].value_number == -2.0
    assert params[(0, 2)].value_number == 3.0
    assert params[(0, 3)].value_label == "ON" and params[(0, 3)].value_number is None
    assert params[(0, 4)].value_label is None and params[(0, 4)].value_number == 2.0
    pk = done.filter("seq = 1").select(F.posexplode("packages")).collect()
    assert [len(r.col.params) for r in pk] == [5, 0]
    assert sorted(pk[0].col.params_map.keys()) == ["A", "B", "C", "D"]
    assert pk[0].col.params_map["D"].value_number == 2.0


def test_labels_of_large_numbers_are_exact(spark):
    values = [2**53, 2**53 + 1, 2**53 + 2, 2**63 - 1, 2**63, 2**64 - 1, 2**70 + 1, 1]
    frames = _frames(spark, {i: [([(4, "D", f"{v:080b}", None, None)],)] for i, v in enumerate(values)})
    got = {r.seq: r.value_label for r in TM.flatten(TM.process_frames(_with_lookups(frames))).collect()}
    assert [got[i] for i in range(len(values))] == [None, "ODD", None, "LAST", None, None, None, "ON"]


def test_episodes_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows, t = [], T0
    for i in range(400):
        t = t + dt.timedelta(minutes=rnd.choice([1, 5, 50, 200]))
        rows.append((rnd.choice([1, 2]), "A", t, i, 0, 0, rnd.choice(["HIGH", "LOW", "NORMAL", None])))
    df = spark.createDataFrame(rows, "spacecraft bigint, code string, time timestamp, seq bigint, pkg int, "
                                     "pos int, health string")
    got = sorted((r.spacecraft, r.start_time, r.end_time, r.readings, r.worst)
                 for r in violation_episodes(df).collect())
    want = []
    for sc in (1, 2):
        run = []
        for r in sorted((r for r in rows if r[0] == sc), key=lambda r: (r[2], r[3])):
            if r[6] in ("HIGH", "LOW"):
                run.append(r)
            elif run:
                want.append(run)
                run = []
        if run:
            want.append(run)
    want = sorted((run[0][0], run[0][2], run[-1][2], len(run),
                   "HIGH" if any(x[6] == "HIGH" for x in run) else "LOW") for run in want)
    assert got == want


def test_flatten_then_regroup_round_trips(spark):
    def p(i, code):
        return (i, code, "0001", None, None)
    frames = _frames(spark, {1: [([p(1, "A"), p(2, "B"), p(3, "A")],), ([],), ([p(4, "C")],)],
                             2: [([],)]})
    flat = TM.flatten(frames)
    counts = frames.select("seq", F.size("packages").alias("n_packages"))
    back = {r.seq: r.packages for r in TM.regroup_frames(flat, counts).collect()}
    orig = {r.seq: r.packages for r in frames.collect()}
    for seq in orig:
        assert [[tuple(x) for x in pk.params] for pk in back[seq]] == [[tuple(x) for x in pk.params] for pk in orig[seq]]
    assert back[1][0].params_map["A"].id == 3 and len(back[1][0].params_map) == 2


def test_handlers_rewrite_values_and_last_header_wins(spark):
    def p(i, code, bits):
        return (i, code, bits, None, None)
    frames = _frames(spark, {1: [([p(1, "PWR", "00001010"), p(1, "FLG", "00000011")],),
                                 ([p(1, "DST", "00000111"), p(1, "OFS", "00000001")],)],
                             2: [([p(1, "PWR", "00000100")],)]})
    done = TM.process_frames(_with_lookups(frames))
    # Made-up handler rules for the test: one per action; DST applies to any spacecraft.
    rules = spark.createDataFrame(
        [(7, "PWR", "scale", 0.5), (7, "FLG", "set_flag", None), (None, "DST", "set_destination", None),
         (7, "OFS", "offset", 100.0)],
        "spacecraft bigint, code string, action string, argument double")
    handled = TM.apply_handlers(done, rules)
    params = {(r.seq, r.pkg, r.pos): r for r in TM.flatten(handled).collect()}
    assert params[(1, 0, 0)].value_number == 5.0 and params[(1, 0, 0)].value == "5.0"
    assert params[(1, 1, 1)].value_number == 101.0
    heads = {r.seq: r for r in handled.select("seq", "head", "proposed_head").collect()}
    # Two handlers propose headers in frame 1: the later one (destination 7) wins,
    # and every handler saw the original header (flag 0).
    assert heads[1].proposed_head.destination == 7 and heads[1].head.destination == 7
    assert heads[1].head.flag == 0
    assert heads[2].proposed_head is None and heads[2].head.destination == 257 + 511
    identity = TM.apply_handlers(done)
    assert identity.filter(F.col("proposed_head").isNotNull()).count() == 0


def test_frames_of_one_spacecraft_are_joined_in_several_tasks(spark):
    head = "named_struct('spacecraft', {}, 'source', 257L, 'destination', 768L, 'type', 1L, 'flag', 0, 'transfer_type', 0, 'time', timestamp'2026-03-02')"
    frames = spark.range(90_000).selectExpr(
        "id as seq", "timestamp'2026-03-02' as received_at",
        f"if(id < 80000, {head.format('7L')}, {head.format('cast(null as bigint)')}) as head")
    formulas = spark.createDataFrame([(7, 1, "unsigned", None, None)], SCHEMAS["formulas"])
    before = {k: spark.conf.get(k, None) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = TM.with_configuration(frames, spark.createDataFrame([], SCHEMAS["config_docs"]), formulas)
        tasks = joined.groupBy(F.spark_partition_id().alias("task")).agg(
            F.count("*").alias("frames"), F.count("formulas").alias("found"), F.count_distinct("seq").alias("distinct")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    assert sum(t.frames for t in tasks) == sum(t.distinct for t in tasks) == 90_000
    assert sum(t.found for t in tasks) == 80_000
    assert max(t.found for t in tasks) < 60_000
