"""Replay historical data through a streaming job, to test it or to see what it would have reported."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.folders import Folder, Scratch
from meterproof.frames import run_concurrently
from meterproof.functions import clock
from meterproof.sources.schemas import TableSchema
from meterproof.streaming.base import StreamJob

_EPOCH = datetime(1970, 1, 1)
Period = tuple[datetime | None, datetime | None]


def _split_arrival_periods(
    table: DataFrame, arrival_column: str, num_periods: int
) -> list[Period]:
    """Split arrival time into half-open intervals with similar row counts. The first and last are unbounded."""
    minute = clock.floor_div(clock.to_micros(arrival_column), clock.MINUTE)
    quantiles = [i / num_periods for i in range(1, num_periods + 1)]
    minute_counts = table.groupBy(minute.alias("minute")).count()
    boundaries = (
        minute_counts.agg(F.percentile("minute", quantiles, F.col("count"))).first()[0]
        or []
    )
    return list(
        pairwise(
            [
                None,
                *(
                    _EPOCH + timedelta(minutes=int(boundary))
                    for boundary in boundaries[:-1]
                ),
                None,
            ]
        )
    )


def select_batch(table: DataFrame, feed: TableSchema, period: Period) -> DataFrame:
    """Return the rows that arrived in ``period``. Filters on the raw column to allow predicate pushdown."""
    start, end = period
    if start:
        table = table.filter(F.col(feed.arrival) >= clock.timestamp_literal(start))
    if end:
        table = table.filter(F.col(feed.arrival) < clock.timestamp_literal(end))
    return table.select(
        *(
            F.col(name).cast(dtype)
            for name, dtype in feed.columns.items()
            if name in table.columns
        )
    )


def _write_batch(
    table: DataFrame, feed: TableSchema, period: Period, folder: Folder
) -> None:
    select_batch(table, feed, period).write.parquet(folder.path)


def replay(job: StreamJob, *tables: DataFrame, batches: int = 3) -> DataFrame:
    """Replay one table per feed through a new ``job`` in arrival order, and return its results.

    The rows land unchanged, split into ``batches`` batches. The job stops after each batch and resumes
    from its checkpoint for the next, as it does under a scheduler.
    """
    periods = _split_arrival_periods(tables[0], job.feeds[0].arrival, batches)
    with Scratch(job.spark) as scratch:
        staging = scratch.folder / "held"
        landing = scratch.folder / "landing"
        write_tasks = (
            partial(
                _write_batch,
                table,
                feed,
                period,
                staging / feed.name / str(batch_index),
            )
            for table, feed in zip(tables, job.feeds, strict=True)
            for batch_index, period in enumerate(periods)
        )
        run_concurrently(job.spark, *write_tasks)
        for batch_index in range(len(periods)):
            for feed in job.feeds:
                (landing / feed.name).create()
                (staging / feed.name / str(batch_index)).move_to(
                    landing / feed.name / str(batch_index)
                )
            job.start(
                *((landing / feed.name).path for feed in job.feeds)
            ).awaitTermination()
    job.finish()
    return job.read()
