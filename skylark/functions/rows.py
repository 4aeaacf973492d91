"""Row selection that the optimizer cannot move.

Catalyst pushes a filter below the projection that computes its condition and
substitutes the expression, so an expensive projection (document parsing,
per-parameter calibration) runs once in the filter and again in the
projection. Selecting rows through a generator (``explode`` of a one-element
array, or of nothing) keeps the condition above the projection: the
projection runs once and the generator reads its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` for which ``condition`` is true."""
    return (df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_kept"))
            .drop("_kept"))
