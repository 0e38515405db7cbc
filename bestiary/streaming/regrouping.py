"""Incremental aggregation where late-arriving rows can update, merge or retract previously written results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bestiary.sources.scratch import materialize
from bestiary.sources.tables import BucketedTable, UpsertTable
from bestiary.streaming.consumers import Consumer, run_consumers

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """An incrementally maintained ``result`` table, equal to ``derive`` applied to all ``facts`` so far.

    Each micro-batch is optionally pre-aggregated by ``summarize`` and then appended to the facts. ``derive``
    must process each fact key independently, because it is rerun only on the groups affected by a batch, and
    its output replaces their result rows. Only the buckets of those groups are read.
    """

    facts: BucketedTable
    derive: Transform
    result: UpsertTable
    summarize: Transform | None = None

    def follow(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Consume ``stream`` and return the result."""
        run_consumers(
            [Consumer(stream, self.update, self.result.folder)], trigger_interval
        )
        return self.result.read()

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.facts.append(
            self.summarize(batch_df) if self.summarize else batch_df, batch_id
        )
        if not self.facts.has(batch_id):
            return
        if not self.facts.batches(before=batch_id):
            self.result.upsert(self.derive(self.facts.read()), batch_id)
            return
        affected_keys = materialize(
            self.facts.read_batches([batch_id]).select(self.facts.key).distinct()
        )
        self.result.replace(
            affected_keys, self.derive(self.facts.read(scope=affected_keys)), batch_id
        )
