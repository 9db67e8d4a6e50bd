"""Landing the line stream: envelope flattening, quarantine and per-batch bookkeeping.

Rows that repeat a ``line_id`` are identical copies.  Jobs that only count parse
every row in place and de-duplicate the small per-line or per-message facts they
need, so the raw text is never shuffled just to drop copies.  Jobs that return
message text de-duplicate the parsed messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamsift.functions import envelope as env
from spamsift.functions.text import text_length

SPAM, HAM = "spam", "ham"
LABELLED = (SPAM, HAM)

OK, EMPTY, UNTRAINABLE = "ok", "empty", "untrainable"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a valid envelope) and ``members`` (valid lines only)."""
    parsed = lines.withColumn("_envelope", env.parse_wrapped(F.col("value")))
    with_reason = parsed.withColumn("reason", env.reject_reason(F.col("value"), F.col("_envelope")))
    return with_reason.withColumn(
        "members", F.when(F.col("reason").isNull(), env.members(F.col("_envelope")))
    ).drop("_envelope")


def _explode_members(parsed: DataFrame, keep: list[str]) -> DataFrame:
    # Rejected lines have no members.  They are dropped after the explode: a condition before it parses every line again.
    exploded = parsed.select(*keep, F.explode_outer("members").alias("_m")).where(F.col("_m").isNotNull())
    return exploded.select(
        *keep,
        F.col("_m.key").alias("msg_key"),
        *[env.field_text(F.col("_m.value"), name).alias(name) for name in env.FIELDS],
    )


def envelope_messages(lines: DataFrame) -> DataFrame:
    """One row per member of every valid envelope line (distinct line_ids).

    Columns: line_id, batch_time, feed, msg_key, feature0, feature1, feature2.
    Lines are parsed where they are read and copies collapse in the exchange
    after parsing, so every consumer of the messages shares one parse.
    """
    return messages_of_distinct_lines(lines).distinct()


def messages_of_distinct_lines(lines: DataFrame) -> DataFrame:
    """``envelope_messages`` of lines without copies, such as landed ones: nothing is moved.

    Copied lines give copied messages, for jobs that reduce each message before they drop copies.
    """
    parsed = parse_lines(lines.select("line_id", "batch_time", "feed", "value"))
    return _explode_members(parsed, ["line_id", "batch_time", "feed"])


def message_facts(lines: DataFrame, **facts: Column) -> DataFrame:
    """Small per-message facts, computed before de-duplication.

    ``facts`` are expressions over the message columns (``feature0..2``).  The
    result has one row per (line_id, msg_key) with line_id, batch_time, feed,
    msg_key and the named facts.
    """
    exploded = _explode_members(parse_lines(lines), ["line_id", "batch_time", "feed"])
    return exploded.select(
        "line_id", "batch_time", "feed", "msg_key", *[expr.alias(name) for name, expr in facts.items()]
    ).distinct()


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every invalid line once, with its reason and its value unchanged."""
    parsed = parse_lines(lines.select("line_id", "batch_time", "feed", "value"))
    return (
        parsed.where(F.col("reason").isNotNull())
        .select("line_id", "batch_time", "feed", "reason", "value")
        .distinct()
    )


def _count_class(members: Column, cls: str) -> Column:
    return F.size(F.filter(members, lambda m: env.field_text(m["value"], "feature2") == F.lit(cls)))


def line_facts(lines: DataFrame) -> DataFrame:
    """One row per distinct line_id with its validity and message counts.

    Columns: line_id, feed, batch_time, reason, n_messages, n_spam, n_ham,
    value_bytes.
    """
    parsed = parse_lines(lines.select("line_id", "feed", "batch_time", "value"))
    valid = F.col("reason").isNull()
    members = F.col("members")
    return parsed.select(
        "line_id",
        "feed",
        "batch_time",
        "reason",
        F.when(valid, F.size(members)).otherwise(F.lit(0)).cast("long").alias("n_messages"),
        F.when(valid, _count_class(members, SPAM)).otherwise(F.lit(0)).cast("long").alias("n_spam"),
        F.when(valid, _count_class(members, HAM)).otherwise(F.lit(0)).cast("long").alias("n_ham"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("value_bytes"),
    ).distinct()


def batch_status_from_facts(facts: DataFrame) -> DataFrame:
    counts = facts.groupBy("batch_time").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_spam").alias("n_spam"),
        F.sum("n_ham").alias("n_ham"),
    )
    return counts.select(
        "batch_time",
        "n_lines",
        "n_rejected",
        "n_messages",
        "n_spam",
        "n_ham",
        status_column(F.col("n_messages"), F.col("n_spam"), F.col("n_ham")).alias("status"),
    )


def status_column(n_messages: Column, n_spam: Column, n_ham: Column) -> Column:
    return (
        F.when(n_messages == 0, F.lit(EMPTY))
        .when((n_spam == 0) | (n_ham == 0), F.lit(UNTRAINABLE))
        .otherwise(F.lit(OK))
    )


def batch_status(lines: DataFrame) -> DataFrame:
    """Per one-second batch: lines, rejects, messages, labelled spam and ham, and trainability."""
    return batch_status_from_facts(line_facts(lines))


def batch_class_balance(status: DataFrame) -> DataFrame:
    """For trainable batches: the frequency-ordered classes and whether spam lost index 1.

    Index 0 goes to the more frequent class, ties to the alphabetically first
    ('ham'); the positive class is the one at index 1.
    """
    ok = status.where(F.col("status") == OK)
    ham_first = F.col("n_ham") >= F.col("n_spam")
    first = F.when(ham_first, F.lit(HAM)).otherwise(F.lit(SPAM))
    positive = F.when(ham_first, F.lit(SPAM)).otherwise(F.lit(HAM))
    return ok.select(
        "batch_time",
        first.alias("first_class"),
        positive.alias("positive_class"),
        F.greatest("n_ham", "n_spam").alias("n_first"),
        F.least("n_ham", "n_spam").alias("n_second"),
        (positive == F.lit(HAM)).alias("flipped"),
    )


def class_value_audit(lines: DataFrame) -> DataFrame:
    """Count each distinct class string per feed; only exact 'spam' and 'ham' are valid."""
    facts = message_facts(lines, feature2=F.col("feature2"))
    return (
        facts.groupBy("feed", "feature2")
        .agg(F.count(F.lit(1)).alias("n_messages"))
        .withColumn("valid", F.col("feature2").isin(*LABELLED))
    )


def message_lengths(lines: DataFrame) -> DataFrame:
    """Each message's text length in code points (the dense feature)."""
    facts = message_facts(lines, length=text_length(F.col("feature1")))
    return facts.select("line_id", "msg_key", "length")


def feed_class_balance(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed of the registry: messages, spam, ham, other class values and spam share."""
    facts = line_facts(lines)
    per_feed = facts.groupBy("feed").agg(
        F.sum("n_messages").alias("n_messages"), F.sum("n_spam").alias("n_spam"), F.sum("n_ham").alias("n_ham")
    )
    joined = feeds.select("feed", "batch_size").join(per_feed, "feed", "left")
    n_messages = F.coalesce(F.col("n_messages"), F.lit(0)).cast("long")
    n_spam = F.coalesce(F.col("n_spam"), F.lit(0)).cast("long")
    n_ham = F.coalesce(F.col("n_ham"), F.lit(0)).cast("long")
    return joined.select(
        "feed",
        "batch_size",
        n_messages.alias("n_messages"),
        n_spam.alias("n_spam"),
        n_ham.alias("n_ham"),
        (n_messages - n_spam - n_ham).alias("n_other"),
        F.try_divide(n_spam.cast("double"), (n_spam + n_ham).cast("double")).alias("spam_share"),
    )


def line_size_conformance(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed: valid lines, mean and max messages per line, overflowing and empty lines."""
    valid = line_facts(lines).where(F.col("reason").isNull())
    sized = valid.join(feeds.select("feed", "batch_size"), "feed")
    per_feed = sized.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.avg("n_messages").alias("mean_messages"),
        F.max("n_messages").alias("max_messages"),
        F.count_if(F.col("n_messages") > F.col("batch_size")).alias("n_over"),
        F.count_if(F.col("n_messages") == 0).alias("n_empty"),
    )
    joined = feeds.select("feed", "batch_size").join(per_feed, "feed", "left")
    return joined.select(
        "feed",
        "batch_size",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        "mean_messages",
        F.col("max_messages").cast("long").alias("max_messages"),
        F.coalesce(F.col("n_over"), F.lit(0)).cast("long").alias("n_over"),
        F.coalesce(F.col("n_empty"), F.lit(0)).cast("long").alias("n_empty"),
    )


def lag_seconds(batch_time: Column, received_at: Column) -> Column:
    """batch_time minus received_at in seconds, at microsecond precision."""
    return (F.unix_micros(batch_time) - F.unix_micros(received_at)).cast("double") / F.lit(1_000_000.0)


def ingest_lag_per_batch(lines: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Per batch: lines with a receipt time, their max and mean wait, and how many waited too long."""
    timed = (
        lines.select("line_id", "batch_time", "received_at")
        .where(F.col("received_at").isNotNull())
        .distinct()
        .withColumn("lag", lag_seconds(F.col("batch_time"), F.col("received_at")))
    )
    return timed.groupBy("batch_time").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("mean_lag"),
        F.count_if(F.col("lag") > F.lit(late_after_seconds)).alias("n_late"),
    )


def late_lines(lines: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Lines processed more than ``late_after_seconds`` after they were received."""
    timed = lines.select("line_id", "feed", "batch_time", "received_at").where(F.col("received_at").isNotNull())
    with_lag = timed.withColumn("lag_seconds", lag_seconds(F.col("batch_time"), F.col("received_at")))
    return with_lag.where(F.col("lag_seconds") > F.lit(late_after_seconds)).distinct()


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Non-blank values that arrived under two or more line_ids.

    Values are grouped by their SHA-256 digest and length, so only fixed-size
    keys are shuffled, never the text itself.
    """
    keyed = (
        lines.where(~F.col("value").rlike(r"\A\s*\z"))
        .select(
            "line_id",
            "batch_time",
            F.sha2(F.col("value"), 256).alias("digest"),
            text_length(F.col("value")).alias("value_chars"),
        )
        .distinct()
    )
    grouped = keyed.groupBy("digest", "value_chars").agg(
        F.min("line_id").alias("first_line_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("batch_time").alias("n_batches"),
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("last_batch"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "first_line_id", "copies", "n_batches", "first_batch", "last_batch", "value_chars"
    )


def feed_minute_traffic(facts: DataFrame) -> DataFrame:
    """Per feed and minute of batch time: lines, rejects, messages and value bytes."""
    return (
        facts.withColumn("minute", F.date_trunc("minute", F.col("batch_time")))
        .groupBy("feed", "minute")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
            F.sum("n_messages").alias("n_messages"),
            F.sum("value_bytes").alias("value_bytes"),
        )
    )
