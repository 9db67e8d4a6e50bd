"""Line-first cleaning: rules drop single lines, then texts that lost too much are rejected."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.common import SPACES

REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
MOST_LOST = 0.5
SYMBOLS = "#*$%&|<>"
# Phrases of notices that say nothing about the text around them.
BOILERPLATE = r"(?i)\b(all rights reserved|licensed under|is licensed|terms of (use|service)|privacy policy|accept cookies|under the MIT License)\b"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words inside runs of ``window`` words that stand in the text twice or more."""

    def covered(sorted_runs: Column) -> Column:
        same = lambda run, i: F.coalesce(F.get(sorted_runs, i)["run"] == run["run"], F.lit(False))
        again = F.filter(sorted_runs, lambda run, i: same(run, i - 1) | same(run, i + 1))
        starts = F.array_sort(F.transform(again, lambda run: run["at"]))
        steps = let(starts, lambda s: F.transform(s, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - at, F.lit(window)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(runs: Column) -> Column:
        placed = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(let(F.sort_array(placed), covered))

    runs = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - window + 1), lambda i: F.xxhash64(F.slice(h, i, window))),
    )
    return F.when(F.size(words) < window, 0).otherwise(let(runs, count))


def bad_line(line: Column) -> Column:
    """Whether a line fails: symbols or shouting for punctuation, a menu, a notice or a bare fragment."""
    return let(
        F.struct(F.regexp_count(line, F.lit(f"[^{SPACES}]+")).alias("words"), F.length(line).alias("chars")),
        lambda n: (F.length(F.translate(line, SYMBOLS, "")) * 20 < n["chars"] * 19)
        | (F.regexp_count(line, F.lit("!!|[!?]{2}")) * 4 > n["words"])
        | (F.regexp_count(line, F.lit(r" [|»>•·] ")) * 4 > n["words"])
        | ((n["words"] < 30) & line.rlike(BOILERPLATE))
        | ((n["words"] < 3) & ~line.rlike(r"[.!?…][\"')\]]*\s*$")),
    )


def clean_lines(docs: DataFrame) -> DataFrame:
    """Judge whole texts: measures, the text without failed lines, and whether it is ``kept``.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, clean_text, lost_share,
    base_failed, kept`` to ``doc_id`` (one row per input row).  A text fails at once with under 20
    words or with over 30 % of its words in repeated runs; else it is kept if failed lines hold at
    most half of its characters.  Null and empty texts have no words and fail; null ids stay.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n")
    read = docs.select("doc_id", text.alias("text"), words_of(text).alias("words"))
    worded = F.filter(lines, lambda line: line.rlike(f"[^{SPACES}]"))
    measured = read.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(worded, lambda full: F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter(lines, lambda line: ~(line.rlike(f"[^{SPACES}]") & bad_line(line))), "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    lost = 1 - F.length("clean_text") / F.greatest(F.length("text"), F.lit(1))
    return measured.withColumns({"lost_share": lost, "base_failed": failed}).withColumn("kept", ~failed & (lost <= MOST_LOST)).drop("text")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return clean_lines(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("clean_text")
