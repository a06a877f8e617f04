"""Replay stored rows through a streaming job, to backfill its tables or test it on historical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from cardsieve.scratch import new_folder
from cardsieve.storage import Location
from cardsieve.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def assign_batch_number(df: DataFrame, arrival_time: Column, deliveries: int) -> Column:
    """Return a zero-based batch number that splits rows into roughly equal batches by numeric arrival time.

    Rows with the same arrival time share a batch, and rows with a null time go in the first batch.
    """
    probabilities = [batch_number / deliveries for batch_number in range(1, deliveries)]
    arrival_times_df = df.select(arrival_time.cast("double").alias("arrival"))
    boundaries = (
        arrival_times_df.approxQuantile("arrival", probabilities, 0.01)
        if probabilities
        else []
    )
    return sum(
        (when(arrival_time > boundary, 1).otherwise(0) for boundary in boundaries),
        lit(0),
    )


class Replay:
    """Exposes stored rows as a file stream, `stream`, whose input folder is filled one batch at a time."""

    def __init__(
        self, df: DataFrame, arrival_time: Column, deliveries: int = DEFAULT_NUM_BATCHES
    ) -> None:
        self.deliveries = deliveries
        self._spark = df.sparkSession
        self._folder = new_folder(self._spark, "replay")
        batched_df = df.withColumn(
            "delivery", assign_batch_number(df, arrival_time, deliveries)
        )
        batched_df.write.partitionBy("delivery").parquet(f"{self._folder}/held")
        self.stream = self._spark.readStream.schema(df.schema).parquet(
            f"{self._folder}/inbox/*"
        )

    def deliver(self, batch_number: int) -> None:
        """Move all files of a batch into the stream's input folder in a single rename."""
        staged_folder = Location(
            self._spark, f"{self._folder}/held/delivery={batch_number}"
        )
        if staged_folder.exists():
            staged_folder.move_to(
                Location(self._spark, f"{self._folder}/inbox/{batch_number}")
            )


def run_replay(job: StreamJob, *replays: Replay) -> None:
    """Run the job one batch at a time. It stops after each batch and resumes from its checkpoint."""
    for batch_number in range(max(replay.deliveries for replay in replays)):
        for replay in replays:
            replay.deliver(batch_number)
        job.catch_up()
