"""Boilerplate lines: lines that stand on many sites are cut from the pages around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.common import SPACES, stored
from spamsift.llm.quality import let

SITES = 10
# Sketch estimates within this share of the limit are checked by an exact count.
DOUBT = 0.2


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.regexp_replace(line, f"^[{SPACES}]+|[{SPACES}]+$", ""))


def widespread_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """Hashes in ``lines(doc_id, source, line)`` that at least ``sites`` different sources hold.

    ``first_doc_id`` is the least id that has the line.  One HyperLogLog sketch per line; only lines
    near the limit are counted exactly.  A null source is no site.
    """
    sketched = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("source")).alias("spread"), F.min("doc_id").alias("first_doc_id"))
    wide = stored(sketched.filter(F.col("spread") >= (1 - DOUBT) * sites), "wide-lines")
    near = wide.filter(F.col("spread") <= (1 + DOUBT) * sites).select("line", "first_doc_id")
    exact = lines.select("line", "source").join(near, "line").groupBy("line", "first_doc_id").agg(F.countDistinct("source").alias("spread"))
    sure = wide.filter(F.col("spread") > (1 + DOUBT) * sites).select("line", "first_doc_id")
    return stored(sure.union(exact.filter(F.col("spread") >= sites).select("line", "first_doc_id")), "boilerplate")


def without_boilerplate(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """``docs`` with lines found on ``sites`` sources or more cut from their texts, plus ``n_cut``.

    The least ``doc_id`` that has such a line keeps it, so that of a page copied to many sites one
    full text is left.  Lines are compared without the white space around them; blank lines stay.
    Every row stays, also one that loses its whole text; rows with a null ``doc_id`` are left as they
    are.  A column ``n_chars`` is brought up to date; columns named ``_wide``, ``_cut`` or ``n_cut``
    are not carried over.
    """
    split = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    hashes = F.array_distinct(F.transform(split, line_hash))
    lines = docs.select("doc_id", "source", F.explode(hashes).alias("line"))
    wide = widespread_lines(lines, sites)
    holders = lines.join(wide, "line").filter("doc_id > first_doc_id").groupBy("doc_id").agg(F.collect_set("line").alias("_wide"))
    kept = lambda: F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_wide", line_hash(line)))
    cut = let(
        F.when(F.col("_wide").isNotNull(), kept()),
        lambda rest: F.struct(F.array_join(rest, "\n").alias("text"), (F.size(F.split("text", "\n")) - F.size(rest)).cast("long").alias("n")),
    )
    changed = {"text": F.coalesce("_cut.text", "text"), "n_cut": F.coalesce("_cut.n", F.lit(0)).cast("long")}
    out = docs.drop("_wide", "_cut").join(holders, "doc_id", "left").withColumn("_cut", cut).withColumns(changed)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*(c for c in docs.columns if c not in ("_wide", "_cut", "n_cut")), "n_cut")


def boilerplate_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without lines that stand on ten sources or more and in an earlier document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return without_boilerplate(docs).select("doc_id", "n_cut", "text")
