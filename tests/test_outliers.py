"""Removal of outliers against a plain loop over each group, and residuals followed from pass to pass."""

import numpy as np
import pytest

from skylark.operators.outliers import removal_rounds
from skylark.plans import predictions


def rounds_of(values, deviations=3.0):
    """The round that removes each value, or None."""
    values, removed, done = np.asarray(values, float), [None] * len(values), 0
    while True:
        left = [k for k, r in enumerate(removed) if r is None]
        x = values[left] - values.min()
        far = np.abs(x - x.mean()) > deviations * x.std()
        if not far.any():
            return removed
        done += 1
        for k in np.array(left)[far]:
            removed[k] = done


@pytest.mark.parametrize("offset", [0.0, 1e6])
def test_rounds_match_a_plain_loop(spark, offset):
    rng = np.random.default_rng(5)
    groups = {"many": np.concatenate((rng.normal(0, 1, 300), 10.0 ** np.arange(1, 7), -(7.0 ** np.arange(2, 6)))), "ten": [0.0] * 9 + [1e5],
              "eleven": [0.0] * 10 + [1e5], "equal": [0.1] * 40, "one": [5.0], "calm": rng.uniform(0, 1, 50)}
    groups = {g: np.asarray(v) + offset for g, v in groups.items()}
    rows = [(g, k, float(x)) for g, v in groups.items() for k, x in enumerate(v)]
    rows += [("broken", k, x) for k, x in enumerate([0.0] * 30 + [9.0, float("nan")])]
    got = {(r["g"], r["k"]): r["removed_in_round"] for r in removal_rounds(spark.createDataFrame(rows, "g string, k int, x double"), ["g"], "x").collect()}
    want = {(g, k): r for g, v in groups.items() for k, r in enumerate(rounds_of(v))}
    want |= {("broken", k): None for k in range(32)}
    assert got == want
    assert max(r for r in got.values() if r) >= 4 and got["eleven", 10] == 1 and got["ten", 9] is None


def test_no_samples(spark):
    empty = removal_rounds(spark.createDataFrame([], "g string, x double"), ["g"], "x")
    assert empty.columns == ["g", "x", "removed_in_round"] and empty.collect() == []
    with pytest.raises(ValueError):
        removal_rounds(empty.drop("removed_in_round"), ["g"], "x", deviations=1)


def test_all_measures_are_judged(spark, small_dir):
    got = {(r["seq"], r["measure"]): r["removed_in_round"] for r in predictions.measurement_outliers_job(spark, small_dir).collect()}
    samples = {}
    for query, columns in ((predictions.range_residuals, {"range": "residual_km"}), (predictions.range_rate_residuals, {"range_rate": "residual"}),
                           (predictions.angle_residuals, {"azimuth": "az_residual", "elevation": "el_residual"})):
        samples |= {(r["seq"], m): r[c] for r in query(spark, small_dir).collect() for m, c in columns.items() if r[c] is not None}
    assert set(got) == set(samples) and len(got) > 100
    groups = {}
    for r in predictions.attach_series(spark, small_dir).join(
            spark.read.parquet(f"{small_dir}/tracking_frames.parquet").select("seq", "head.spacecraft", "head.source").distinct(), "seq").collect():
        for measure in ("range", "range_rate", "azimuth", "elevation"):
            if (r["seq"], measure) in samples:
                groups.setdefault((measure, r["spacecraft"], r["source"], r["series_version"]), []).append((r["seq"], measure))
    for members in groups.values():
        assert [got[m] for m in members] == rounds_of([samples[m] for m in members])


def test_trend_follows_passes_in_order(spark, small_dir):
    rows = sorted(predictions.residual_trend(spark, small_dir).collect(), key=lambda r: (r["spacecraft"], r["source"], r["pass_no"]))
    by_pass = {}
    for r in predictions.range_residual_rows(spark, small_dir).where("residual_km is not null").collect():
        by_pass.setdefault((r["spacecraft"], r["source"], r["series_version"]), []).append((r["sample_time"], r["residual_km"]))
    assert len(rows) == len(by_pass) > 0
    before = None
    for r in rows:
        pair, samples = (r["spacecraft"], r["source"]), by_pass[r["spacecraft"], r["source"], r["series_version"]]
        first = before is None or (before["spacecraft"], before["source"]) != pair
        assert r["pass_no"] == (1 if first else before["pass_no"] + 1) and r["samples"] == len(samples)
        assert r["pass_start"] == min(t for t, _ in samples) and r["mean_km"] == pytest.approx(np.mean([x for _, x in samples]))
        assert r["change_km"] is None if first else r["change_km"] == pytest.approx(r["mean_km"] - before["mean_km"], abs=1e-9)
        assert first or (before["pass_start"], before["series_version"]) < (r["pass_start"], r["series_version"])
        before = r
