"""Start and supervise streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bestiary.session import (
    SMALL_TASK_SETTINGS,
    is_local,
    lent_settings,
    limit_listing_parallelism,
)
from bestiary.sources.folders import Folder
from bestiary.sources.scratch import short_lived_results

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Consumer:
    """A consumer of ``stream`` with its own checkpoint, stored in its output folder ``home``.

    ``handle`` receives each micro-batch and its 1-based ID. For a streaming aggregation, it receives only the
    updated groups. After a restart, the last batch may be replayed with the same ID.
    """

    stream: DataFrame
    handle: Callable[[DataFrame, int], None]
    home: Folder

    def start(self, every: str | None = None) -> StreamingQuery:
        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_results():
                self.handle(batch_df, batch_id + 1)
            log.info("finished batch %d of %s", batch_id + 1, self.home.path)

        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(handle_batch)
            .option("checkpointLocation", (self.home / "_checkpoint").path)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with lent_settings(
            self.stream.sparkSession, _stream_settings(self.stream.sparkSession)
        ):
            return writer.start()


def run_consumers(consumers: Sequence[Consumer], every: str | None = None) -> None:
    """Run consumers concurrently until all available input is processed or, with ``every``, until they are stopped.

    If one fails, the others finish processing their input before the error is raised. With ``every``, they
    are stopped immediately so that the job's supervisor can restart them all.
    """
    with limit_listing_parallelism(
        consumers[0].stream.sparkSession
    ), ExitStack() as cleanup:
        queries = []
        for consumer in consumers:
            queries.append(consumer.start(every))
            cleanup.callback(queries[-1].stop)
        if every:
            while queries:
                queries = [
                    query for query in queries if not query.awaitTermination(timeout=1)
                ]
        for query in queries:
            with suppress(StreamingQueryException):
                query.awaitTermination()
        for query in queries:
            if failure := query.exception():
                raise failure


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a consumer's ``stream``, emitting each distinct row in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines them
    map-side. A row is new if all its occurrences so far have the same micro-batch timestamp.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    distinct_df = timestamped_df.groupBy(*stream.columns).agg(
        F.expr("min(_batch_time) = max(_batch_time) AS _is_new")
    )
    return distinct_df.filter("_is_new").drop("_is_new")


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default settings that a query captures at startup. Explicit session settings take precedence."""
    state_store_prefix = "spark.sql.streaming.stateStore"
    settings = {
        # State is never evicted, so keep it on disk rather than on the heap.
        f"{state_store_prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{state_store_prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{state_store_prefix}.rocksdb.trackTotalNumberOfRows": "false",
        **SMALL_TASK_SETTINGS,
    }
    if is_local(spark):
        # Stateful partitions are never coalesced, and one machine gains nothing from the default 200 state stores.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
