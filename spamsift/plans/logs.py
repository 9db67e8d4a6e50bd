"""Jobs over the drivers' console score logs: groups, scores, CSV files and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spamsift.operators import score_logs
from spamsift.session import scratch_path
from spamsift.sources.tables import read_table


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_logs")


def score_log_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bracket group of every run's log, possibly spanning lines."""
    return score_logs.bracket_groups(_logs(spark, data_dir)).select("run_id", "pos", "body")


def parse_score_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four printed scores of every valid bracket group."""
    groups = score_logs.bracket_groups(_logs(spark, data_dir))
    return score_logs.parse_groups(groups).drop("start_line")


def rejected_score_groups(
    spark: SparkSession, data_dir: str, side_table: str | None = None, strict: bool = False
) -> DataFrame:
    """Bracket groups that are not score lists, kept in a side table; strict mode fails instead."""
    groups = score_logs.bracket_groups(_logs(spark, data_dir))
    rejects = score_logs.reject_groups(groups)
    if strict:
        score_logs.fail_on_rejects(rejects).collect()
    path = side_table or scratch_path(spark, "rejected-score-groups")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def score_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid score groups numbered per run: the per-batch score series."""
    groups = score_logs.bracket_groups(_logs(spark, data_dir))
    return score_logs.score_series(score_logs.parse_groups(groups))


def score_log_to_csv(
    spark: SparkSession, data_dir: str, csv_path: str | None = None, side_table: str | None = None
) -> DataFrame:
    """Convert every run's log into a CSV of batch number and four scores, one file per run.

    Groups that are not score lists are set aside in a side table.
    """
    runs = read_table(spark, data_dir, "runs")
    groups = score_logs.bracket_groups(_logs(spark, data_dir))
    score_logs.reject_groups(groups).write.mode("errorifexists").parquet(
        side_table or scratch_path(spark, "rejected-score-groups")
    )
    series = score_logs.score_series(score_logs.parse_groups(groups))
    path = csv_path or scratch_path(spark, "score-csv")
    score_logs.write_score_csvs(series, runs, path)
    return series.join(runs.select("run_id", "log_name"), "run_id", "left").select(
        "run_id", "log_name", "batch_no", *score_logs.SCORES
    )


def batch_outcome_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch banner: its time and whether it scored, printed 'No Data', junk or nothing."""
    logs = _logs(spark, data_dir)
    return score_logs.batch_outcome_timeline(logs, score_logs.bracket_groups(logs))


def run_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: batches seen, scored, failed or empty, and mean and worst scores."""
    logs = _logs(spark, data_dir)
    groups = score_logs.bracket_groups(logs)
    timeline = score_logs.batch_outcome_timeline(logs, groups)
    return score_logs.run_score_summary(read_table(spark, data_dir, "runs"), timeline, score_logs.parse_groups(groups))


def model_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scores per model and script over every scored batch."""
    groups = score_logs.bracket_groups(_logs(spark, data_dir))
    return score_logs.model_score_comparison(read_table(spark, data_dir, "runs"), score_logs.parse_groups(groups))


def rolling_f1_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-batch trailing mean of each run's F1 series."""
    return score_logs.rolling_f1(score_series(spark, data_dir))


def crashed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that stopped abnormally, their last batch time and whether the log ends mid-list."""
    logs = _logs(spark, data_dir)
    timeline = score_logs.batch_outcome_timeline(logs, score_logs.bracket_groups(logs))
    return score_logs.crashed_runs(read_table(spark, data_dir, "runs"), logs, timeline)


# Reference SQL (DuckDB over the input tables as views) stating what the log queries return.
# Each run's log is rebuilt as one string here, which is fine for checking small tables.

_LOG_GROUPS_CTE = r"""
WITH lines AS (SELECT DISTINCT run_id, line_no, line FROM run_logs),
logs AS (SELECT run_id, string_agg(line, chr(10) ORDER BY line_no) AS log FROM lines GROUP BY run_id),
cut AS (SELECT run_id, regexp_extract_all(log, '\[([^\[\]]*)', 1) AS bodies FROM logs),
groups AS (
  SELECT run_id, CAST(UNNEST(range(1, len(bodies) + 1)) AS INTEGER) AS pos, UNNEST(bodies) AS body FROM cut
),
fields AS (
  SELECT run_id, pos, body, string_split(body, ',') AS parts FROM groups
),
trimmed AS (
  SELECT run_id, pos, body, len(parts) AS n_fields,
         regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS f1,
         regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS f2,
         regexp_replace(parts[3], '^\s+|\s+$', '', 'g') AS f3,
         regexp_replace(parts[4], '^\s+|\s+$', '', 'g') AS f4
  FROM fields
),
checked AS (
  SELECT *, n_fields >= 4
         AND regexp_full_match(f1, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         AND regexp_full_match(f2, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         AND regexp_full_match(f3, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         AND regexp_full_match(f4, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AS valid
  FROM trimmed
),
parsed AS (
  SELECT run_id, pos, CAST(f1 AS DOUBLE) AS accuracy, CAST(f2 AS DOUBLE) AS precision,
         CAST(f3 AS DOUBLE) AS recall, CAST(f4 AS DOUBLE) AS f1
  FROM checked WHERE valid
),
series AS (
  SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY pos) AS batch_no, pos, accuracy, precision, recall, f1
  FROM parsed
)
"""

SCORE_LOG_GROUPS_SQL = _LOG_GROUPS_CTE + "SELECT run_id, pos, body FROM groups"

PARSE_SCORE_GROUPS_SQL = _LOG_GROUPS_CTE + "SELECT run_id, pos, accuracy, precision, recall, f1 FROM parsed"

REJECTED_SCORE_GROUPS_SQL = _LOG_GROUPS_CTE + """
SELECT run_id, pos, CASE WHEN n_fields < 4 THEN 'too_few_fields' ELSE 'not_numeric' END AS reason, body
FROM checked WHERE NOT valid"""

SCORE_SERIES_SQL = _LOG_GROUPS_CTE + "SELECT run_id, batch_no, pos, accuracy, precision, recall, f1 FROM series"

SCORE_LOG_TO_CSV_SQL = _LOG_GROUPS_CTE + """
SELECT s.run_id, r.log_name, s.batch_no, s.accuracy, s.precision, s.recall, s.f1
FROM series s LEFT JOIN runs r USING (run_id)"""

ROLLING_F1_PER_RUN_SQL = _LOG_GROUPS_CTE + """
SELECT run_id, batch_no, f1,
       avg(f1) OVER w AS f1_mean10, CAST(count(*) OVER w AS INTEGER) AS n_window
FROM series
WINDOW w AS (PARTITION BY run_id ORDER BY batch_no ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""

MODEL_SCORE_COMPARISON_SQL = _LOG_GROUPS_CTE + """
SELECT r.model, r.script, count(DISTINCT p.run_id) AS n_runs, count(*) AS n_batches,
       avg(p.accuracy) AS accuracy, avg(p.precision) AS precision, avg(p.recall) AS recall, avg(p.f1) AS f1
FROM parsed p JOIN runs r USING (run_id)
GROUP BY r.model, r.script"""

CRASHED_RUNS_SQL = r"""
WITH lines AS (SELECT DISTINCT run_id, line_no, line FROM run_logs),
logs AS (
  SELECT run_id, reverse(string_agg(line, chr(10) ORDER BY line_no)) AS backwards, count(*) AS n_lines
  FROM lines GROUP BY run_id
),
banners AS (
  SELECT run_id,
         max_by(strptime(regexp_extract(line, '^={9} (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ={9}$', 1),
                         '%Y-%m-%d %H:%M:%S'), line_no) AS last_batch_time
  FROM lines
  WHERE regexp_full_match(line, '={9} \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} ={9}')
  GROUP BY run_id
)
SELECT r.run_id, r.model, r.started_at, b.last_batch_time,
       COALESCE(strpos(l.backwards, '[') > 0
                AND (strpos(l.backwards, ']') = 0 OR strpos(l.backwards, '[') < strpos(l.backwards, ']')), false)
         AS unfinished,
       COALESCE(l.n_lines, 0) AS n_lines
FROM runs r LEFT JOIN logs l USING (run_id) LEFT JOIN banners b USING (run_id)
WHERE r.stopped_at IS NULL
"""

_TIMELINE_CTE = _LOG_GROUPS_CTE + r""",
counted AS (
  SELECT run_id, line_no, line, length(line) - length(replace(line, '[', '')) AS opens FROM lines
),
cumulative AS (
  SELECT *, coalesce(sum(opens) OVER (PARTITION BY run_id ORDER BY line_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM counted
),
group_lines AS (
  SELECT g.run_id, g.pos, g.valid, c.line_no AS start_line
  FROM checked g JOIN cumulative c ON g.run_id = c.run_id AND g.pos > c.before AND g.pos <= c.before + c.opens
),
banners AS (
  SELECT run_id, line_no, row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS seq,
         strptime(regexp_extract(line, '^={9} (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ={9}$', 1),
                  '%Y-%m-%d %H:%M:%S') AS batch_time
  FROM lines WHERE regexp_full_match(line, '={9} \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} ={9}')
),
segments AS (
  SELECT l.run_id, l.line_no, l.line,
         (SELECT max(b.seq) FROM banners b WHERE b.run_id = l.run_id AND b.line_no <= l.line_no) AS seq
  FROM lines l
),
flags AS (
  SELECT b.run_id, b.seq, b.batch_time,
         EXISTS (SELECT 1 FROM group_lines g JOIN segments s ON g.run_id = s.run_id AND g.start_line = s.line_no
                 WHERE s.run_id = b.run_id AND s.seq = b.seq AND g.valid) AS scored,
         EXISTS (SELECT 1 FROM segments s WHERE s.run_id = b.run_id AND s.seq = b.seq AND s.line = 'No Data') AS no_data,
         EXISTS (SELECT 1 FROM group_lines g JOIN segments s ON g.run_id = s.run_id AND g.start_line = s.line_no
                 WHERE s.run_id = b.run_id AND s.seq = b.seq) AS any_group
  FROM banners b
),
timeline AS (
  SELECT run_id, seq, batch_time,
         CASE WHEN scored THEN 'scored' WHEN no_data THEN 'no_data' WHEN any_group THEN 'junk' ELSE 'empty' END
           AS outcome
  FROM flags
)
"""

BATCH_OUTCOME_TIMELINE_SQL = _TIMELINE_CTE + "SELECT run_id, CAST(seq AS BIGINT) AS seq, batch_time, outcome FROM timeline"

RUN_SCORE_SUMMARY_SQL = _TIMELINE_CTE + """
SELECT r.run_id, r.model, r.script, r.feed,
       COALESCE(t.n_batches, 0) AS n_batches, COALESCE(t.n_scored, 0) AS n_scored,
       COALESCE(t.n_no_data, 0) AS n_no_data, COALESCE(t.n_empty, 0) AS n_empty,
       p.mean_accuracy, p.mean_f1, p.min_f1, r.stopped_at IS NULL AS crashed
FROM runs r
LEFT JOIN (
  SELECT run_id, count(*) AS n_batches, count(*) FILTER (WHERE outcome = 'scored') AS n_scored,
         count(*) FILTER (WHERE outcome = 'no_data') AS n_no_data, count(*) FILTER (WHERE outcome = 'empty') AS n_empty
  FROM timeline GROUP BY run_id
) t USING (run_id)
LEFT JOIN (
  SELECT run_id, avg(accuracy) AS mean_accuracy, avg(f1) AS mean_f1, min(f1) AS min_f1 FROM parsed GROUP BY run_id
) p USING (run_id)
"""
