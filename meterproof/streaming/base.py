"""Shared streaming infrastructure: feed readers, checkpointing and state between micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from meterproof.folders import Folder
from meterproof.sinks.parquet import ParquetTable
from meterproof.sources.schemas import TableSchema


class StreamJob(ABC):
    """Base class for jobs that stream from directories where Parquet files land in row arrival order.

    Results, state and the Spark checkpoint are all stored under ``folder``. After a restart, Spark retries
    the unfinished batch; ``process`` is idempotent, so a retry neither loses nor duplicates data.
    """

    feeds: tuple[TableSchema, ...]

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.spark = folder.spark

    @abstractmethod
    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Transform the input streams, one per feed, into the stream that ``process`` receives."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored results with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results stored so far."""

    def finish(self) -> None:
        """Flush any pending state. Call this only after the feeds have permanently ended."""

    def follow(self, feed: TableSchema, landing_dir: str) -> DataFrame:
        """Read a landing directory as a stream, using the feed's declared schema."""
        return (
            self.reader()
            .schema(feed.schema)
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir)
        )

    def reader(self) -> DataStreamReader:
        """Return a reader with no file age limit. By default Spark skips files over a week older than the newest."""
        return self.spark.readStream.option("maxFileAge", "365000d")

    def start(self, *landing_dirs: str, every: str | None = None) -> StreamingQuery:
        """Start the query or resume it from its checkpoint, with one landing directory per feed.

        If ``every`` is a trigger interval such as ``"5 minutes"``, the job keeps running. Otherwise it
        processes the available data and stops, which suits scheduled runs.
        """
        if len(landing_dirs) != len(self.feeds):
            raise ValueError(
                f"give one landing folder for each of {[feed.name for feed in self.feeds]}"
            )
        return (
            self.prepare(*map(self.follow, self.feeds, landing_dirs))
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", (self.folder / "progress").path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )


class BatchStateTable:
    """A state table that each batch derives from the previous batch's state.

    Writes alternate between two directories, so a retried batch can still read its input and storage stays bounded.
    """

    _MARK = "_batch-"

    def __init__(self, folder: Folder, schema: str) -> None:
        self._turns = [ParquetTable(folder / name, schema) for name in ("even", "odd")]

    def before(self, batch_id: int) -> DataFrame:
        """Return the state at the start of the given batch."""
        return self._turns[(batch_id - 1) % 2].read()

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the state at the end of the given batch and return the stored table."""
        table = self._turns[batch_id % 2]
        table.overwrite(df)
        (table.folder / f"{self._MARK}{batch_id}").create()
        return table.read()

    def latest(self) -> DataFrame:
        """Return the latest fully committed state."""
        names = (name for table in self._turns for name in table.folder.names())
        committed_ids = [
            int(name.removeprefix(self._MARK))
            for name in names
            if name.startswith(self._MARK)
        ]
        return self.before(max(committed_ids, default=-1) + 1)
