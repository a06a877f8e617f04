"""A streaming job that applies each micro-batch to the warehouse exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsieve.plans.maintenance import merge_small_folders
from cardsieve.scratch import scratch_scope
from cardsieve.sources.warehouse import Change, Warehouse

# Each batch adds a folder to every partition it writes. A partition is compacted once it has this many.
MAINTENANCE_INTERVAL_BATCHES = 25


@dataclass(frozen=True)
class StreamJob:
    """Runs `apply(change, batch_df)` for each micro-batch of `source`.

    The batch ID is committed together with the batch's output. Spark replays the last batch after a
    restart, and the ID shows whether it was already applied. `after_commit` runs in either case.
    """

    name: str
    warehouse: Warehouse
    source: DataFrame
    apply: Callable[[Change, DataFrame], None]
    after_commit: Callable[[], object] | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream, with a trigger such as `processingTime="1 minute"`."""
        with self.warehouse.change() as change:
            checkpoint = change.marks.setdefault(
                f"stream_checkpoint:{self.name}",
                f"_streams/{self.name}-{uuid.uuid4().hex}",
            )
        writer = self.source.writeStream.foreachBatch(self.handle).option(
            "checkpointLocation", f"{self.warehouse.root}/{checkpoint}"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_id_key = f"stream_batch:{self.name}"
        with scratch_scope(self.warehouse.spark):
            with self.warehouse.change() as change:
                if change.marks.get(batch_id_key) != batch_id:
                    self.apply(change, batch_df)
                if change.written_tables:
                    change.marks[batch_id_key] = batch_id
            if self.after_commit:
                self.after_commit()
        merge_small_folders(
            self.warehouse, change.written_tables, MAINTENANCE_INTERVAL_BATCHES - 1
        )
