"""Console score logs: bracket groups, parsed scores, batch numbering and run summaries.

A run's log is its lines in ``line_no`` order joined by line feeds.  Every ``[``
starts a group whose body runs to the next ``]`` or ``[`` or the end of the log,
so a score list broken across lines is still one group.  Groups are cut line by
line: bodies that close on their own line come from one regular expression, and
a group left open at the end of a line is stitched together from the following
lines up to the next line holding a bracket.  No run's log is ever held as one
string, and ordered scans (bracket counts, banner numbers, batch numbers,
trailing means) run inside blocks of lines with a small per-block prefix, so a
very long run is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The text after each '[' up to the next bracket of either kind or the end of the line.
GROUP_BODY = r"\[([^\[\]]*)"
# A printed decimal number: optional sign, digits with optional fraction, optional exponent.
NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# A batch banner: nine '=', a space, 'YYYY-MM-DD HH:MM:SS', a space, nine '='.
BANNER = r"\A={9} (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ={9}\z"
NO_DATA = "No Data"

SCORES = ("accuracy", "precision", "recall", "f1")
CSV_HEADER = "Batch no,Accuracy,Precision,Recall,F1 Score"

TOO_FEW_FIELDS, NOT_NUMERIC = "too_few_fields", "not_numeric"
SCORED, NO_DATA_OUTCOME, JUNK, EMPTY = "scored", "no_data", "junk", "empty"


def _count_char(text: Column, char: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))).cast("int")


# Lines (or groups) per block for the ordered scans below: every window runs inside one
# (run, block) partition, and only small per-block summaries are scanned per run.
BLOCK_ROWS = 65536


def _block(order: Column, block_rows: int) -> Column:
    return F.floor(order / F.lit(block_rows)).cast("long")


def running_count(df: DataFrame, order_col: str, flag: Column, name: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``name``: per run, how many rows up to and including this one (by ``order_col``) have ``flag``.

    Computed block-wise, so no run is sorted whole in one task.
    """
    marked = df.withColumn("_flag", flag.cast("int")).withColumn("_blk", _block(F.col(order_col), block_rows))
    blocks = marked.groupBy("run_id", "_blk").agg(F.sum("_flag").alias("_blk_count"))
    prior = Window.partitionBy("run_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("run_id", "_blk", F.coalesce(F.sum("_blk_count").over(prior), F.lit(0)).alias("_prior"))
    inside = Window.partitionBy("run_id", "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    counted = marked.join(blocks, ["run_id", "_blk"]).withColumn(
        name, (F.col("_prior") + F.sum("_flag").over(inside)).cast("long")
    )
    return counted.drop("_flag", "_blk", "_prior")


def log_lines(run_logs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per log line: bracket bookkeeping used to cut groups."""
    lines = run_logs.select("run_id", "line_no", "line").distinct()
    base = (
        lines.withColumn("_opens", _count_char(F.col("line"), "["))
        .withColumn("_has_bracket", F.col("line").rlike(r"[\[\]]"))
        .withColumn("_ends_open", F.regexp_extract("line", r"([\[\]])[^\[\]]*\z", 1) == F.lit("["))
        .withColumn("_prefix", F.regexp_extract("line", r"\A([^\[\]]*)", 1))
        .withColumn("_bodies", F.regexp_extract_all("line", F.lit(GROUP_BODY), 1))
        .withColumn("_blk", _block(F.col("line_no"), block_rows))
    )
    marker = F.when(F.col("_has_bracket"), F.struct(F.col("line_no").alias("no"), F.col("_ends_open").alias("open")))
    blocks = base.groupBy("run_id", "_blk").agg(F.sum("_opens").alias("_blk_opens"), F.max(marker).alias("_blk_last"))
    prior = Window.partitionBy("run_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "run_id",
        "_blk",
        F.coalesce(F.sum("_blk_opens").over(prior), F.lit(0)).alias("_opens_prior"),
        F.last("_blk_last", ignorenulls=True).over(prior).alias("_anchor_prior"),
    )
    inside = Window.partitionBy("run_id", "_blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    joined = base.join(blocks, ["run_id", "_blk"])
    return (
        joined.withColumn(
            "_opens_before", (F.col("_opens_prior") + F.coalesce(F.sum("_opens").over(inside), F.lit(0))).cast("int")
        )
        .withColumn("_anchor", F.coalesce(F.last(marker, ignorenulls=True).over(inside), F.col("_anchor_prior")))
        .drop("_blk", "_opens_prior", "_anchor_prior")
    )


def bracket_groups(run_logs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every bracket group: run_id, pos (1-based '[' count in the run), body, start_line."""
    lines = log_lines(run_logs, block_rows)
    inline = lines.select(
        "run_id",
        "line_no",
        "_opens_before",
        "_ends_open",
        F.posexplode("_bodies").alias("_i", "body"),
        F.size("_bodies").alias("_n"),
    )
    # A group that stays open at the end of its line is completed below.
    closed = inline.where(~(F.col("_ends_open") & (F.col("_i") == F.col("_n") - 1))).select(
        "run_id",
        (F.col("_opens_before") + F.col("_i") + 1).cast("int").alias("pos"),
        "body",
        F.col("line_no").alias("start_line"),
    )
    tails = inline.where(F.col("_ends_open") & (F.col("_i") == F.col("_n") - 1)).select(
        "run_id",
        F.col("line_no").alias("start_line"),
        (F.col("_opens_before") + F.col("_i") + 1).cast("int").alias("pos"),
        F.col("line_no").alias("piece_no"),
        F.col("body").alias("piece"),
    )
    continued = (
        lines.where(F.col("_anchor.open"))
        .select(
            "run_id",
            F.col("_anchor.no").alias("start_line"),
            F.col("line_no").alias("piece_no"),
            F.when(F.col("_has_bracket"), F.col("_prefix")).otherwise(F.col("line")).alias("piece"),
        )
    )
    pieces = tails.drop("pos").unionByName(continued)
    stitched = pieces.groupBy("run_id", "start_line").agg(
        F.array_sort(F.collect_list(F.struct("piece_no", "piece"))).alias("_pieces")
    )
    opened = stitched.join(tails.select("run_id", "start_line", "pos"), ["run_id", "start_line"]).select(
        "run_id",
        "pos",
        F.array_join(F.transform("_pieces", lambda p: p["piece"]), "\n").alias("body"),
        "start_line",
    )
    return closed.unionByName(opened)


def _fields(body: Column) -> Column:
    return F.split(body, ",", -1)


def _trimmed_field(body: Column, i: int) -> Column:
    return F.regexp_replace(F.try_element_at(_fields(body), F.lit(i)), r"\A\s+|\s+\z", "")


def group_is_valid(body: Column) -> Column:
    numeric = [_trimmed_field(body, i).rlike(NUMBER) for i in range(1, 5)]
    return (F.size(_fields(body)) >= 4) & numeric[0] & numeric[1] & numeric[2] & numeric[3]


def parse_groups(groups: DataFrame) -> DataFrame:
    """Valid score groups with the four scores as doubles."""
    valid = groups.where(group_is_valid(F.col("body")))
    return valid.select(
        "run_id",
        "pos",
        *[_trimmed_field(F.col("body"), i + 1).cast("double").alias(name) for i, name in enumerate(SCORES)],
        "start_line",
    )


def reject_groups(groups: DataFrame) -> DataFrame:
    """Groups that are not score lists, with 'too_few_fields' or 'not_numeric'."""
    bad = groups.where(~group_is_valid(F.col("body")))
    reason = F.when(F.size(_fields(F.col("body"))) < 4, F.lit(TOO_FEW_FIELDS)).otherwise(F.lit(NOT_NUMERIC))
    return bad.select("run_id", "pos", reason.alias("reason"), "body")


def fail_on_rejects(rejects: DataFrame) -> DataFrame:
    """Strict mode: raise at execution time when any group is not a score list."""
    first = rejects.agg(F.min(F.struct("run_id", "pos")).alias("_first"), F.count(F.lit(1)).alias("_n"))
    return first.select(
        F.when(
            F.col("_n") > 0,
            F.raise_error(
                F.concat(
                    F.lit("score log holds groups that are not score lists; first at run "),
                    F.col("_first.run_id").cast("string"),
                    F.lit(", bracket "),
                    F.col("_first.pos").cast("string"),
                )
            ),
        ).alias("_check")
    )


def score_series(parsed: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Valid groups numbered 1, 2, 3... per run in order of appearance."""
    numbered = running_count(parsed, "pos", F.lit(True), "batch_no", block_rows)
    return numbered.select("run_id", "batch_no", "pos", *SCORES)


def csv_lines(series: DataFrame, runs: DataFrame) -> DataFrame:
    """Text lines of one CSV per run: the header (order 0) then one row per batch.

    Every run of ``runs`` or of the series gets its header, so a run without
    scores still gets a header-only file.
    """
    run_ids = runs.select("run_id").unionByName(series.select("run_id")).distinct()
    header = run_ids.select("run_id", F.lit(0).cast("long").alias("batch_no"), F.lit(CSV_HEADER).alias("value"))
    rows = series.select(
        "run_id",
        "batch_no",
        F.concat_ws(",", F.col("batch_no").cast("string"), *[F.col(c).cast("string") for c in SCORES]).alias("value"),
    )
    return header.unionByName(rows)


def write_score_csvs(series: DataFrame, runs: DataFrame, path: str) -> None:
    """Write one CSV per run under ``path/run_id=<id>/``.

    A run's folder is replaced when the run is written again; folders of other
    runs and anything else under ``path`` are left alone.
    """
    (
        csv_lines(series, runs)
        .repartition("run_id")
        .sortWithinPartitions("run_id", "batch_no")
        .select("run_id", "value")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .text(path)
    )


def _banner_counts(run_logs: DataFrame, block_rows: int) -> DataFrame:
    """Every log line with ``seq``: how many banners appear up to and including it."""
    lines = run_logs.select("run_id", "line_no", "line").distinct()
    timed = lines.withColumn("_time", F.regexp_extract("line", BANNER, 1))
    return running_count(timed, "line_no", F.col("_time") != F.lit(""), "seq", block_rows)


def banners(run_logs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Banner lines with their batch time and sequence number per run."""
    counted = _banner_counts(run_logs, block_rows)
    return counted.where(F.col("_time") != "").select(
        "run_id", "line_no", "seq", F.to_timestamp("_time", "yyyy-MM-dd HH:mm:ss").alias("batch_time")
    )


def batch_times(run_logs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per log line: the time in the run's last banner up to it, null before the first."""
    counted = _banner_counts(run_logs, block_rows)
    marks = counted.where(F.col("_time") != "").select("run_id", "seq", F.to_timestamp("_time", "yyyy-MM-dd HH:mm:ss").alias("batch_time"))
    return counted.join(marks, ["run_id", "seq"], "left").select("run_id", "line_no", "batch_time")


def batch_outcome_timeline(run_logs: DataFrame, groups: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per banner: its batch time and whether the batch scored, printed 'No Data', junk or nothing."""
    counted = _banner_counts(run_logs, block_rows)
    marks = counted.where(F.col("_time") != "").select(
        "run_id", "seq", F.to_timestamp("_time", "yyyy-MM-dd HH:mm:ss").alias("batch_time")
    )
    with_seq = counted.where(F.col("seq") > 0)
    no_data = with_seq.groupBy("run_id", "seq").agg(F.max((F.col("line") == NO_DATA).cast("int")).alias("_no_data"))
    group_seq = groups.withColumn("_valid", group_is_valid(F.col("body"))).join(
        with_seq.select("run_id", F.col("line_no").alias("start_line"), "seq"), ["run_id", "start_line"]
    )
    group_flags = group_seq.groupBy("run_id", "seq").agg(
        F.max(F.col("_valid").cast("int")).alias("_scored"), F.count(F.lit(1)).alias("_groups")
    )
    joined = marks.join(no_data, ["run_id", "seq"], "left").join(group_flags, ["run_id", "seq"], "left")
    outcome = (
        F.when(F.col("_scored") == 1, F.lit(SCORED))
        .when(F.col("_no_data") == 1, F.lit(NO_DATA_OUTCOME))
        .when(F.col("_groups") > 0, F.lit(JUNK))
        .otherwise(F.lit(EMPTY))
    )
    return joined.select("run_id", "seq", "batch_time", outcome.alias("outcome"))


def run_score_summary(runs: DataFrame, timeline: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per run: banners seen, scored, 'No Data' and empty batches, and mean and worst scores."""
    outcomes = timeline.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.count_if(F.col("outcome") == SCORED).alias("n_scored"),
        F.count_if(F.col("outcome") == NO_DATA_OUTCOME).alias("n_no_data"),
        F.count_if(F.col("outcome") == EMPTY).alias("n_empty"),
    )
    scores = parsed.groupBy("run_id").agg(
        F.avg("accuracy").alias("mean_accuracy"), F.avg("f1").alias("mean_f1"), F.min("f1").alias("min_f1")
    )
    joined = runs.join(outcomes, "run_id", "left").join(scores, "run_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "run_id",
        "model",
        "script",
        "feed",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_batches", "n_scored", "n_no_data", "n_empty")],
        "mean_accuracy",
        "mean_f1",
        "min_f1",
        F.col("stopped_at").isNull().alias("crashed"),
    )


def model_score_comparison(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Mean scores over all scored batches per (model, script)."""
    joined = parsed.join(runs.select("run_id", "model", "script"), "run_id")
    return joined.groupBy("model", "script").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count(F.lit(1)).alias("n_batches"),
        *[F.avg(c).alias(c) for c in SCORES],
    )


def rolling_f1(series: DataFrame, window: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Trailing mean of F1 over the last ``window`` batches of each run.

    Windows run inside (run, block) partitions; each block also sees the last
    ``window - 1`` rows of the block before it as context.
    """
    block_rows = max(block_rows, window)
    rows = series.select("run_id", "batch_no", "f1").withColumn("_blk", _block(F.col("batch_no"), block_rows))
    own = rows.withColumn("_context", F.lit(False))
    tail = rows.where(F.pmod(F.col("batch_no"), F.lit(block_rows)) >= block_rows - (window - 1)).select(
        "run_id", "batch_no", "f1", (F.col("_blk") + 1).alias("_blk"), F.lit(True).alias("_context")
    )
    trailing = Window.partitionBy("run_id", "_blk").orderBy("batch_no").rowsBetween(-(window - 1), 0)
    return (
        own.unionByName(tail)
        .select(
            "run_id",
            "batch_no",
            "f1",
            "_context",
            F.avg("f1").over(trailing).alias("f1_mean10"),
            F.count(F.lit(1)).over(trailing).cast("int").alias("n_window"),
        )
        .where(~F.col("_context"))
        .drop("_context")
    )


def crashed_runs(
    runs: DataFrame, run_logs: DataFrame, timeline: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Runs without a stop time: last batch time, whether the log ends inside a list, line count."""
    lines = log_lines(run_logs, block_rows)
    per_run = lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max_by(F.col("_ends_open"), F.when(F.col("_has_bracket"), F.col("line_no"))).alias("_last_open"),
    )
    last_banner = timeline.groupBy("run_id").agg(F.max_by("batch_time", "seq").alias("last_batch_time"))
    crashed = runs.where(F.col("stopped_at").isNull())
    joined = crashed.join(per_run, "run_id", "left").join(last_banner, "run_id", "left")
    return joined.select(
        "run_id",
        "model",
        "started_at",
        "last_batch_time",
        F.coalesce(F.col("_last_open"), F.lit(False)).alias("unfinished"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
    )


def format_score_list(scores: list[Column]) -> Column:
    """The printed form ``[a, p, r, f]`` of four doubles; each number reads back to the same double."""
    return F.concat(F.lit("["), F.concat_ws(", ", *[s.cast("string") for s in scores]), F.lit("]"))
