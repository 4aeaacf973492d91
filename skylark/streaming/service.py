"""The tracking application as one service that keeps running.

Three queries run side by side: prediction requests, the prediction table, and
frames with their errors. Each looks for new rows at intervals. Before a batch
of frames is compared with predictions, the prediction table catches up, so a
reply serves every frame that was received after it, also while the service
runs. All queries keep their progress under the output folder; a service that
was stopped, or that failed, goes on where it left off.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylark.streaming import jobs as J

REQUEST_TOPIC = "external_measurement_data"
ERROR_TOPIC = "measure_message"
POLL_SECONDS = 0.2


class TrackingService:
    """Starts, watches and stops the queries; ``interval`` is how often they look for new rows."""

    def __init__(self, spark: SparkSession, source_dir: str, out_dir: str, interval: str = "10 seconds",
                 max_files_per_trigger: int | None = None) -> None:
        self._spark, self._source, self._out = spark, source_dir, out_dir
        self._run = partial(J.start_query, processingTime=interval)
        self._files = max_files_per_trigger
        self._queries: list[StreamingQuery] = []

    def start(self) -> TrackingService:
        replies = J.run_prediction_table(self._spark, self._source, self._out, max_files_per_trigger=self._files, run=self._run)
        requests = J.run_prediction_requests(self._spark, self._source, self._out, run=self._run)
        frames = J.run_frames(self._spark, self._source, self._out, self._files, run=self._run, first=replies.processAllAvailable)
        # Frames wait for replies, so they are stopped first.
        self._queries = [frames, requests, replies]
        return self

    def run_until(self, told_to_stop: Callable[[], bool]) -> None:
        """Keep running until ``told_to_stop`` says so, then stop. A failed query stops the service and is raised."""
        try:
            while not told_to_stop():
                for query in self._queries:
                    if not query.isActive:
                        query.awaitTermination()
                time.sleep(POLL_SECONDS)
        finally:
            self.stop()

    def catch_up(self) -> None:
        """Wait until everything that is there now has been published."""
        for query in reversed(self._queries):
            query.processAllAvailable()

    def stop(self) -> None:
        """Let each query finish its batch and end it. A batch that was cut off all the same is repeated after a restart."""
        for query in self._queries:
            while query.isActive and query.status["isTriggerActive"]:
                time.sleep(POLL_SECONDS)
            query.stop()


def published(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per output topic the number of records, and how many have a prediction series."""
    frames = J.read_tracking_records(spark, out_dir).select("out_topic", "series_version")
    none = F.lit(None).cast("bigint").alias("series_version")
    for path, topic in (("request_topic", REQUEST_TOPIC), ("error_topic", ERROR_TOPIC)):
        frames = frames.unionByName(spark.read.parquet(f"{out_dir}/{path}").select(F.lit(topic).alias("out_topic"), none))
    return frames.groupBy("out_topic").agg(F.count(F.lit(1)).alias("records"), F.count("series_version").alias("with_series"))
