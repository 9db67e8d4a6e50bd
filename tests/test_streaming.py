"""Streaming jobs: the final tables equal the batch jobs, and restarts neither lose nor repeat input."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spamsift.operators import ingest
from spamsift.sources.tables import read_feed_lines
from spamsift.streaming import jobs
from spamsift.streaming.landing import Tables, land_lines, read_feed_stream, run
from tests.helpers import spark_rows


def _split_feed(source: str, folder: str, parts: int) -> None:
    """Copy the feed into ``parts`` files, in line order, repeating one file's rows in the next (a replay)."""
    table = pq.read_table(source).sort_by("line_id")
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        chunk = table.slice(i * size, size)
        if i > 0:
            previous = table.slice((i - 1) * size, min(size, 5))
            chunk = pa.concat_tables([previous, chunk])
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture()
def split_feed(sf001, scratch):
    folder = os.path.join(scratch, "feed")
    _split_feed(os.path.join(sf001, "feed_lines.parquet"), folder, 4)
    return folder


def test_stream_equals_batch_with_restart(spark, sf001, scratch, split_feed):
    tables = Tables(os.path.join(scratch, "out"))
    checkpoint = os.path.join(scratch, "checkpoint")

    def handler(session, lines, epoch, tabs):
        jobs.land_messages_handler(session, lines, epoch, tabs)
        jobs.batch_status_handler(session, lines, epoch, tabs)

    # First run: one file per micro-batch, stopped after the first two batches.
    first = run(spark, read_feed_stream(spark, split_feed, max_files_per_trigger=1), handler, tables, checkpoint,
                available_now=False, trigger_seconds=1)
    while first.lastProgress is None or first.lastProgress.get("batchId", -1) < 1:
        first.awaitTermination(1)
    first.stop()
    # Restart from the checkpoint and run to the end.
    second = run(spark, read_feed_stream(spark, split_feed, max_files_per_trigger=1), handler, tables, checkpoint)
    second.awaitTermination()

    lines = read_feed_lines(spark, sf001)
    messages = spark.read.parquet(tables.path("messages")).drop("epoch")
    assert spark_rows(messages) == spark_rows(ingest.envelope_messages(lines).select(*messages.columns))
    status = jobs.read_totals(spark, tables, "status")
    expected = ingest.batch_status(lines)
    assert spark_rows(status.select(*expected.columns)) == spark_rows(expected)


def test_replayed_epoch_changes_nothing(spark, sf001, scratch):
    tables = Tables(os.path.join(scratch, "replay"))
    lines = read_feed_lines(spark, sf001)
    for epoch in (0, 0, 1):
        new = land_lines(spark, lines, epoch, tables)
        jobs.batch_status_handler(spark, new, epoch, tables)
    status = jobs.read_totals(spark, tables, "status")
    expected = ingest.batch_status(lines)
    assert spark_rows(status.select(*expected.columns)) == spark_rows(expected)
