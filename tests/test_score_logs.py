"""Score-log groups, parsing, numbering, CSV round trip and timelines on invented logs."""

from __future__ import annotations

import glob
import os

import pytest

from spamsift.operators import score_logs

# Invented console logs.
LOG_A = [
    "starting up",
    "========= 2024-01-01 00:00:01 =========",
    "[0.625, 0.666667, 0.5, 0.571429]",
    "========= 2024-01-01 00:00:02 =========",
    "No Data",
    "========= 2024-01-01 00:00:03 =========",
    "[Stage 12:>   (0 + 2) / 2]",
    "[0.75, 0.0,",
    " 0.0, 0.0]",
    "========= 2024-01-01 00:00:04 =========",
    "========= 2024-01-01 00:00:05 =========",
    "[1,0,0,0,9] [0.5, 0.5]",
    "[1,1,1,1",
]
LOG_B = ["no brackets here"]


def _logs(spark):
    rows = [(1, i + 1, line) for i, line in enumerate(LOG_A)] + [(2, i + 1, line) for i, line in enumerate(LOG_B)]
    return spark.createDataFrame(rows, "run_id long, line_no long, line string")


def test_groups_parse_and_series(spark):
    logs = _logs(spark)
    groups = score_logs.bracket_groups(logs)
    bodies = {r.pos: r.body for r in groups.where("run_id = 1").collect()}
    assert bodies == {
        1: "0.625, 0.666667, 0.5, 0.571429",
        2: "Stage 12:>   (0 + 2) / 2",
        3: "0.75, 0.0,\n 0.0, 0.0",
        4: "1,0,0,0,9",
        5: "0.5, 0.5",
        6: "1,1,1,1",
    }
    series = [tuple(r) for r in score_logs.score_series(score_logs.parse_groups(groups)).orderBy("batch_no").collect()]
    assert series == [
        (1, 1, 1, 0.625, 0.666667, 0.5, 0.571429),
        (1, 2, 3, 0.75, 0.0, 0.0, 0.0),
        (1, 3, 4, 1.0, 0.0, 0.0, 0.0),
        (1, 4, 6, 1.0, 1.0, 1.0, 1.0),
    ]
    rejects = {r.pos: r.reason for r in score_logs.reject_groups(groups).collect()}
    assert rejects == {2: "too_few_fields", 5: "too_few_fields"}


def test_timeline(spark):
    logs = _logs(spark)
    timeline = score_logs.batch_outcome_timeline(logs, score_logs.bracket_groups(logs))
    outcomes = [(r.seq, r.outcome) for r in timeline.orderBy("seq").collect()]
    assert outcomes == [(1, "scored"), (2, "no_data"), (3, "scored"), (4, "empty"), (5, "scored")]


def test_csv_round_trip(spark, scratch):
    logs = _logs(spark)
    runs = spark.createDataFrame([(1,), (2,)], "run_id long")
    series = score_logs.score_series(score_logs.parse_groups(score_logs.bracket_groups(logs)))
    path = os.path.join(scratch, "csv")
    score_logs.write_score_csvs(series, runs, path)
    files = {os.path.basename(os.path.dirname(p)): p for p in glob.glob(os.path.join(path, "run_id=*", "part-*"))}
    assert set(files) == {"run_id=1", "run_id=2"}
    with open(files["run_id=2"]) as handle:
        assert handle.read().splitlines() == [score_logs.CSV_HEADER]
    with open(files["run_id=1"]) as handle:
        lines = handle.read().splitlines()
    assert lines[0] == score_logs.CSV_HEADER
    parsed = [tuple(float(v) for v in line.split(",")) for line in lines[1:]]
    expected = [(float(r.batch_no), r.accuracy, r.precision, r.recall, r.f1) for r in series.orderBy("batch_no").collect()]
    assert parsed == expected


def test_crash_detection(spark):
    logs = _logs(spark)
    runs = spark.createDataFrame([(1, "sgd", None, None)], "run_id long, model string, started_at timestamp, stopped_at timestamp")
    timeline = score_logs.batch_outcome_timeline(logs, score_logs.bracket_groups(logs))
    row = score_logs.crashed_runs(runs, logs, timeline).first()
    assert row.unfinished is True
    assert row.n_lines == len(LOG_A)
    assert str(row.last_batch_time) == "2024-01-01 00:00:05"


def test_text_log_files_read_in_order(spark, scratch):
    from spamsift.sources.logs import read_text_logs

    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "o_a.txt"), "w") as handle:
        handle.write("\n".join(LOG_A) + "\n")
    with open(os.path.join(folder, "o_b.txt"), "w") as handle:
        handle.write("\r\n".join(LOG_B))
    runs = spark.createDataFrame([(1, "o_a.txt"), (2, "o_b.txt")], "run_id long, log_name string")
    logs = read_text_logs(spark, folder, runs)
    got = sorted((r.run_id, r.line_no, r.line) for r in logs.collect())
    expected = sorted([(1, i + 1, line) for i, line in enumerate(LOG_A)] + [(2, i + 1, line) for i, line in enumerate(LOG_B)])
    assert got == expected


@pytest.mark.parametrize("block_rows", [1, 2, 3, 5])
def test_results_do_not_depend_on_block_size(spark, block_rows):
    logs = _logs(spark)
    big = score_logs.BLOCK_ROWS

    def collect(df):
        return sorted(tuple(r) for r in df.collect())

    groups_small = score_logs.bracket_groups(logs, block_rows)
    assert collect(groups_small) == collect(score_logs.bracket_groups(logs, big))
    series_small = score_logs.score_series(score_logs.parse_groups(groups_small), block_rows)
    series_big = score_logs.score_series(score_logs.parse_groups(score_logs.bracket_groups(logs, big)), big)
    assert collect(series_small) == collect(series_big)
    assert collect(score_logs.rolling_f1(series_small, 2, block_rows=max(block_rows, 2))) == collect(
        score_logs.rolling_f1(series_big, 2, block_rows=big)
    )
    assert collect(score_logs.batch_outcome_timeline(logs, groups_small, block_rows)) == collect(
        score_logs.batch_outcome_timeline(logs, groups_small, big)
    )
