"""Console score logs stored as text files, read into (run_id, log_name, line_no, line) rows.

Each file is one run's log.  Files are read whole (``wholetext``), so line order
is the file's own order; a console log is bounded by its run's length.  The
run id is a stable hash of the file path unless a mapping is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_logs(spark: SparkSession, path: str, runs: DataFrame | None = None) -> DataFrame:
    """Read every log file under ``path``.

    With ``runs`` (run_id, log_name), run ids come from the file name; otherwise
    from a hash of the file path.  A trailing line feed does not add an empty line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("_path"), F.col("value").alias("_text")
    )
    files = files.withColumn("log_name", F.regexp_extract("_path", r"([^/]+)\z", 1))
    body = F.regexp_replace(F.col("_text"), r"\r?\n\z", "")
    lines = files.select("_path", "log_name", F.posexplode(F.split(body, r"\r?\n", -1)).alias("_pos", "line"))
    lines = lines.select("_path", "log_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")
    if runs is not None:
        return lines.join(runs.select("run_id", "log_name"), "log_name").select("run_id", "log_name", "line_no", "line")
    return lines.select(F.xxhash64("_path").alias("run_id"), "log_name", "line_no", "line")
