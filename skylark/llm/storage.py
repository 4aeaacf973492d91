"""Intermediate tables of corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skylark.session import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the files, so neither they nor a lost executor repeat the
    work before it, and every branch sees the same rows.
    """
    path = run_dir(df.sparkSession, f"corpus/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
