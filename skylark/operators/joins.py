"""Interval (as-of) lookups.

Spark has no as-of join. An interval lookup here is an equi-join on the key
and a time bucket: each bounded interval is repeated once per bucket it
overlaps, each probe row lands in exactly one bucket, and a range predicate
keeps the interval that contains the probe time. Intervals open at one end
(at most one at each end of a key's history) join on the key alone. Probe
rows are never replicated and no key ever meets all intervals of its history,
so the join stays linear in its inputs however long the history grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.session import materialize

# Rows of one key that a task of a spread join gets, about.
PART_ROWS = 10_000


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def interval_join(probe: DataFrame, intervals: DataFrame, keys: list[str], probe_ts: str,
                  start: str, end: str, bucket_seconds: int = 86_400,
                  how: str = "left") -> DataFrame:
    """Join each probe row to the interval ``[start, end)`` of its key holding ``probe_ts``.

    Intervals of one key must not overlap. A null ``start`` or ``end`` leaves
    that side open. Bounded intervals are repeated once per time bucket they
    overlap and matched on (keys, bucket); open intervals (at most one at
    each end of a key's history) are matched on the keys alone. Each probe
    row meets only a handful of candidates either way, and the probe is read
    once. Which side is broadcast is left to Spark. Interval columns other than the keys keep
    their names, so rename them beforehand if they collide.
    """
    step = bucket_seconds * 1_000_000
    values = [c for c in intervals.columns if c not in keys]
    bounded = intervals.filter(F.col(start).isNotNull() & F.col(end).isNotNull())
    bounded = (bounded.filter(F.col(start) < F.col(end))
               .withColumn("_bucket", F.explode(F.sequence(
                   F.floor(micros(F.col(start)) / step),
                   F.floor((micros(F.col(end)) - 1) / step)))))
    open_ = intervals.filter(F.col(start).isNull() | F.col(end).isNull())

    ts = F.col(probe_ts)
    p = probe.withColumn("_bucket", F.floor(micros(ts) / step))
    b = (bounded.select(*[F.col(k).alias(f"_bk_{k}") for k in keys], "_bucket",
                                       *[F.col(v).alias(f"_b_{v}") for v in values],
                                       F.lit(True).alias("_b_hit")))
    o = (open_.select(*[F.col(k).alias(f"_ok_{k}") for k in keys],
                          *[F.col(v).alias(f"_o_{v}") for v in values],
                          F.lit(True).alias("_o_hit")))
    cond_b = [p["_bucket"] == b["_bucket"]] + [p[k] == b[f"_bk_{k}"] for k in keys]
    cond_b.append((b[f"_b_{start}"].isNull() | (ts >= b[f"_b_{start}"])) & (ts < b[f"_b_{end}"]))
    joined = p.join(b, on=cond_b, how="left").drop(b["_bucket"])
    cond_o = [joined[k] == o[f"_ok_{k}"] for k in keys]
    cond_o.append((o[f"_o_{start}"].isNull() | (ts >= o[f"_o_{start}"]))
                  & (o[f"_o_{end}"].isNull() | (ts < o[f"_o_{end}"])))
    cond = cond_o[0]
    for c in cond_o[1:]:
        cond = cond & c
    joined = joined.join(o, on=cond, how="left")
    matched_b = F.coalesce(F.col("_b_hit"), F.lit(False))
    out = joined.select(
        *[F.col(c) for c in probe.columns],
        *[F.when(matched_b, F.col(f"_b_{v}")).otherwise(F.col(f"_o_{v}")).alias(v) for v in values],
        (matched_b | F.coalesce(F.col("_o_hit"), F.lit(False))).alias("_hit"))
    if how == "inner":
        out = out.filter("_hit")
    elif how != "left":
        raise ValueError(f"how must be 'left' or 'inner', got {how!r}")
    return out.drop("_hit")


# ------------------------------------------------------------ crowded keys

def crowded_keys(rows: DataFrame, key: str, part_rows: int = PART_ROWS) -> DataFrame:
    """``key`` and ``parts``: the keys, null included, with more than ``part_rows`` rows, and how many parts those rows make.

    A join gathers all rows of a key in one task. Rows dealt to parts with
    :func:`with_part` and a lookup repeated with :func:`for_each_part` meet on
    the key and ``_part`` instead, so no task grows with the share of one key.
    The keys are counted once, so both sides see the same parts.
    """
    parts = F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("parts")
    return materialize(rows.groupBy(key).agg(parts).where("parts > 1"))


def _parts_of(rows: DataFrame, crowded: DataFrame, key: str) -> DataFrame:
    """There is at most one crowded key for every ``part_rows`` rows, so every task gets all of them."""
    keys = crowded.select(F.col(key).alias("_crowded"), F.col("parts").alias("_parts"))
    return rows.join(F.broadcast(keys), F.col(key).eqNullSafe(F.col("_crowded")), "left").drop("_crowded")


def with_part(rows: DataFrame, crowded: DataFrame, key: str, by: str) -> DataFrame:
    """``rows`` with the ``_part`` of their key that they belong to, by a hash of the column ``by``."""
    part = F.coalesce(F.pmod(F.xxhash64(by), F.col("_parts")).cast("int"), F.lit(0))
    return _parts_of(rows, crowded, key).withColumn("_part", part).drop("_parts")


def for_each_part(lookup: DataFrame, crowded: DataFrame, key: str) -> DataFrame:
    """``lookup`` with every row once for each ``_part`` of its key."""
    parts = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    return _parts_of(lookup, crowded, key).withColumn("_part", parts).drop("_parts")


# ------------------------------------------------------------ overlapping intervals

# Cells are never narrower than 2**30 microseconds (18 minutes), so that most intervals share one width.
LEAST_WIDTH = 30


def in_cells(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Each interval with the time cells it touches: ``width`` (cells last ``2**width`` microseconds) and ``cell``.

    An interval gets cells about as long as itself, so it touches two at most,
    however long it is.
    """
    width = F.greatest(F.lit(LEAST_WIDTH), F.ceil(F.log2(micros(F.col(end)) - micros(F.col(start)) + 1))).cast("int")
    return with_cells(intervals.withColumn("width", width), start, end)


def with_cells(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """One row for each cell of the row's own ``width`` that it touches."""
    cells = f"sequence(shiftright(unix_micros(`{start}`), width), shiftright(unix_micros(`{end}`), width))"
    return intervals.withColumn("cell", F.explode(F.expr(cells)))


def widths_of(cells: DataFrame) -> list[int]:
    """The widths in use; there are at most a few dozen."""
    return sorted(r["width"] for r in cells.select("width").distinct().collect())


def covering(points: DataFrame, intervals: DataFrame, keys: list[str], at: str, start: str, end: str) -> DataFrame:
    """Every point with every interval ``[start, end]`` of its key that holds it; intervals may overlap.

    Inner join. A point looks into one cell of each width in use, so it only
    meets intervals that are near it in time.
    """
    cells = in_cells(intervals, start, end)
    widths = F.array(*map(F.lit, widths_of(cells))).cast("array<int>")
    looked = with_cells(points.withColumn("width", F.explode(widths)), at, at)
    return (looked.join(cells, [*keys, "width", "cell"]).where(F.col(at).between(F.col(start), F.col(end)))
            .drop("width", "cell"))


def overlaps(intervals: DataFrame, keys: list[str], id_col: str, start: str, end: str) -> DataFrame:
    """Each pair of intervals of one key that share more than an instant, once: the columns of both as structs ``a`` and ``b``.

    The longer interval of a pair waits in its cells and the other one looks
    for it there; the cell in which the overlap begins reports the pair.
    """
    rest = [c for c in intervals.columns if c not in keys]
    cells = in_cells(intervals.where(F.col(start) < F.col(end)), start, end)
    home = cells.select(*keys, "width", "cell", F.struct(*rest).alias("a"))
    wider = F.filter(F.array(*map(F.lit, widths_of(cells))).cast("array<int>"), lambda w: w >= F.col("own"))
    visits = with_cells(cells.drop("cell").distinct().withColumnRenamed("width", "own").withColumn("width", F.explode(wider)), start, end)
    visits = visits.select(*keys, "width", "cell", "own", F.struct(*rest).alias("b"))
    a, b = F.col("a"), F.col("b")
    from_, to = F.greatest(a[start], b[start]), F.least(a[end], b[end])
    met = home.join(visits, [*keys, "width", "cell"]).withColumn("_from", micros(from_))
    once = (F.col("own") < F.col("width")) | (a[id_col] < b[id_col])
    return met.where(once & (from_ < to) & (F.col("cell") == F.expr("shiftright(_from, width)"))).select(*keys, "a", "b")
