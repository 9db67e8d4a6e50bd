"""Host reputation: labelled page outcomes, shrunk from host to registered domain to suffix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.common import stored

# Host, path and verdict of the rules that label pages; the longest fitting one counts.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block"))
# A page is blocked if the chance of a good outcome is below 0.5 by this many deviations.
DEVIATIONS = 1.64
LEVELS = ("suffix", "domain", "host")
STRENGTHS = (2.0, 1000.0)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of ``url``; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def fitting_rule(host: Column, path: Column) -> Column:
    """The longest rule, as text and verdict, that holds for the host or a parent and starts the path."""
    fits = None
    for rule_host, rule_path, verdict in sorted(RULES, key=lambda r: -len(r[0] + r[1])):
        found = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        case = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        fits = F.when(case, found) if fits is None else fits.when(case, found)
    return fits


def posterior(pages: DataFrame) -> DataFrame:
    """Beta posterior of a good outcome for every host of ``pages(host, good)``; ``good`` null: not labelled.

    ``labelled`` counts the outcomes under the host's suffix: at 0, nothing but the whole corpus speaks for or
    against it.  From the whole corpus down to the host, a level's prior has the mean of the level above; its
    strength is set by how far the groups of that level differ (method of moments) and bounded.
    """
    labels = F.regexp_extract("host", r"[^.]+\.[^.]+$", 0)
    hosts = pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("k"))
    hosts = hosts.withColumns({"suffix": F.regexp_extract("host", r"[^.]*$", 0), "domain": F.when(labels == "", F.col("host")).otherwise(labels)})
    hosts = stored(hosts.join(hosts.groupBy("suffix").agg(F.sum("n").alias("labelled")), "suffix"), "hosts")
    total = hosts.agg(F.coalesce(F.sum("k"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    hosts = hosts.withColumn("mean", F.lit((total[0] + 1) / (total[1] + 2)))
    for level in LEVELS:
        above = hosts.groupBy(level).agg(F.sum("n").alias("level_n"), F.sum("k").alias("level_k"), F.first("mean").alias("level_mean"))
        above = stored(above, "levels")
        share = F.col("level_k") / F.greatest("level_n", F.lit(1))
        # Variance between groups beyond that of drawing n outcomes each.
        spread = above.filter("level_n > 1").agg(
            F.avg((share - F.col("level_mean")) ** 2).alias("spread"),
            F.avg(F.col("level_mean") * (1 - F.col("level_mean"))).alias("even"),
            F.avg(F.col("level_mean") * (1 - F.col("level_mean")) / F.col("level_n")).alias("noise"),
        )
        found = spread.first()
        strength = STRENGTHS[0]
        if found.spread is not None:
            strength = max(strength, min(STRENGTHS[1], found.even / max(found.spread - found.noise, 1e-6)))
        weight = F.col("level_n") + strength
        above = above.select(level, ((F.col("level_k") + strength * F.col("level_mean")) / weight).alias("mean"), weight.alias("weight"))
        hosts = stored(hosts.drop("mean", "weight").join(above, level), "hosts")
    return hosts.select("host", "labelled", "mean", F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1)).alias("deviation"))


def judge_urls(pages: DataFrame) -> DataFrame:
    """Verdict for every page url: a fitting rule's, else blocked if its host's posterior is clearly bad.

    Pages under a rule are the labelled outcomes the reputations learn from.  One row per input
    row: ``page_id, host, path, rule, verdict, labelled, mean, bound`` (the
    greatest likely chance of a good outcome); a null url has an empty host, whose
    pages share one reputation.
    """
    host, path = host_and_path(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("fit", fitting_rule(F.col("host"), F.col("path")))
    good = (F.col("fit.verdict") == "allow").cast("long")
    judged = read.join(posterior(read.select("host", good.alias("good"))), "host")
    bound = F.col("mean") + DEVIATIONS * F.col("deviation")
    verdict = F.coalesce("fit.verdict", F.when(bound < 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "labelled", "mean", bound.alias("bound"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict for every url of the pages table."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
