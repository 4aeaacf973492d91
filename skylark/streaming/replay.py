"""Replaying an archive into a stream's landing folder.

Backfills and restarts feed archived records to a streaming job by writing
them, slice by slice, as new files into the folder the job watches. Each slice
is one new file set, so the job sees it as newly arrived data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def land(records: DataFrame, landing_dir: str, table: str) -> str:
    """Append one slice of ``table`` to its sub-folder of ``landing_dir``; the
    new files are what the table's stream picks up next."""
    path = f"{landing_dir.rstrip('/')}/{table}"
    records.write.mode("append").parquet(path)
    return path
