"""Approximate reports stay within their stated error of exact DuckDB answers."""

import bisect

import duckdb

from skylark.plans import telemetry


def duck(base_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("tracking_frames", "telemetry_frames"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet') "
                    "QUALIFY row_number() OVER (PARTITION BY seq) = 1")
    return con


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    target = q * n
    return v in values and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1)


def test_parameter_quartiles_rank(spark, mid_dir):
    rows = [r for r in telemetry._processed_params(spark, mid_dir)
            .select("spacecraft", "code", "value_number").collect()
            if r.value_number is not None and r.value_number == r.value_number]
    groups = {}
    for r in rows:
        groups.setdefault((r.spacecraft, r.code), []).append(r.value_number)
    got = telemetry.parameter_value_quantiles(spark, mid_dir).collect()
    assert {(r.spacecraft, r.code) for r in got} == set(groups)
    assert all(_rank_ok(groups[(r.spacecraft, r.code)], r.q, r.value) for r in got)


def test_residual_quantiles_rank(spark, mid_dir):
    from skylark.plans import predictions
    groups = {}
    for r in predictions.range_residual_rows(spark, mid_dir).collect():
        if r.residual_km is not None:
            groups.setdefault(r.source, []).append(abs(r.residual_km))
    got = predictions.residual_quantiles(spark, mid_dir).collect()
    assert {r.source for r in got} == set(groups)
    assert all(_rank_ok(groups[r.source], r.q, r.abs_residual_km) for r in got)
