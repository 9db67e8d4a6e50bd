"""Packing labelled messages into envelope lines, so that they can be sent through the line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spamsift.operators.ranking import with_sums_before

LINE_RECORDS = 100


def envelope_lines(corpus: DataFrame, size: int = LINE_RECORDS) -> DataFrame:
    """Corpus rows in the order of ``msg_id``, ``size`` to a line: ``line_no, first_msg_id, n_records, value``.

    Only ids are numbered over the whole corpus; texts move once to their ids and once to their lines.  Null
    fields are left out of a record; rows that share an id follow each other.
    """
    ids = corpus.groupBy("msg_id").agg(F.count("*").alias("rows"))
    placed = with_sums_before(ids, ["msg_id"], {"rows": "before"}).select("msg_id", "before")
    within = F.row_number().over(Window.partitionBy("msg_id").orderBy("body", "subject", "category"))
    record = F.struct(F.col("subject").alias("feature0"), F.col("body").alias("feature1"), F.col("category").alias("feature2"))
    place = F.col("before") + within - 1
    records = corpus.join(placed, "msg_id").select("msg_id", place.alias("place"), record.alias("record"))
    lines = records.groupBy(F.floor(F.col("place") / size).cast("long").alias("line_no")).agg(
        F.min("msg_id").alias("first_msg_id"),
        F.count("*").cast("int").alias("n_records"),
        F.array_sort(F.collect_list(F.struct("place", "record"))).alias("records"),
    )
    members = F.map_from_entries(F.transform("records", lambda r, i: F.struct(i.cast("string").alias("name"), r["record"].alias("record"))))
    return lines.select("line_no", "first_msg_id", "n_records", F.to_json(members).alias("value"))
