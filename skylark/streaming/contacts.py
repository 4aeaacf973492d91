"""The contact log: which station was in contact with which spacecraft, kept up to date by late frames.

The log has one row for each spacecraft, station and day, with the contacts of
that day. A batch reads the days that its frames belong to, joins the frames to
the contacts there and writes those days anew. Its cost therefore depends on
the days it touches and not on the length of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators.contacts import SPAN, joined, short_spans
from skylark.sources.tables import stream_table
from skylark.streaming import sinks as S
from skylark.streaming.jobs import run_available

GAP_SECONDS = 300
SIMULATED = 2
PAIR = ["spacecraft", "source"]


def run_contact_log(spark: SparkSession, source_dir: str, out_dir: str, gap_seconds: float = GAP_SECONDS,
                    max_files_per_trigger: int | None = None, landing: bool = False) -> None:
    """Log contacts from real frames, whatever they carry; ``gap_seconds`` is the longest pause within a contact.

    A frame counts at its own time however late it arrives: it can begin a
    contact, lengthen one or join two. Frames without a spacecraft, station or
    time stay out.
    """
    path, keys = f"{out_dir}/contact_days", [*PAIR, "day"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        real = batch.where(~F.col("head.transfer_type").eqNullSafe(SIMULATED))
        new = short_spans(real.select("head.spacecraft", "head.source", "head.time"), PAIR, "time", gap_seconds).persist()
        spans = new
        if S.exists(spark, path):
            days = [r["day"] for r in new.select("day").distinct().collect()]
            log = spark.read.parquet(path).where(F.col("day").isin(days) & F.col(S.BATCH_COL).between(0, batch_id - 1))
            touched = S.latest_per_key(log, keys).join(new.select(*keys).distinct(), keys, "left_semi")
            spans = new.unionByName(touched.select(*keys, F.inline("contacts")))
        by_day = joined(spans, keys, gap_seconds).groupBy(*keys).agg(F.collect_list(F.struct(*SPAN)).alias("contacts"))
        S.write_batch(by_day.repartition("day"), path, batch_id, ["day"])
        new.unpersist()

    stream = stream_table(spark, source_dir, "tracking_frames", max_files_per_trigger, landing)
    run_available(stream, handle, out_dir, "contact_log", once=["seq"])


def read_contact_log(spark: SparkSession, out_dir: str, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """One row per contact; those that went on past midnight are put together.

    A day has at most as many contacts as there are pauses in it, so the
    history of one station and spacecraft stays small however many frames it had.
    """
    days = S.latest_per_key(spark.read.parquet(f"{out_dir}/contact_days"), [*PAIR, "day"])
    return joined(days.select(*PAIR, F.inline("contacts")), PAIR, gap_seconds)
