"""Personal data in texts: patterns for entities, then terms that give an entity away.

A term discloses an entity if, by the corpus, seeing the term leaves little doubt which entity is
meant: minus log2 of P(entity | term) stays under a limit in bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.common import stored
from spamsift.llm.quality import let

# A match starts where the last one ended or where no earlier character could belong to it, and
# never gives characters back: the same matches as without these marks, in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "phone": "+"}
KINDS = [*PATTERNS, "term"]
# Characters on either side of an entity in which terms are linked to it.
NEAR = 60
TERM = r"[^\W\d_]+"
MOST_DOUBT_BITS = 1.0
# A term that meets an entity in fewer different surroundings is rare and may stand there by chance.
# It is judged as if up to so many more documents held it without the entity.
RARE_SURROUNDINGS = 3
UNSEEN = 2.0


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""

    def value(i: Column) -> Column:
        digit = F.substring(number, F.length(number) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    places = F.sequence(F.lit(0), F.length(number) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def at_most_255(part: Column) -> Column:
    return (F.length(part) <= 3) & (F.concat(F.lit("0"), F.right(part, F.lit(3))).cast("int") <= 255)


VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), lambda part: at_most_255(F.ltrim(part, F.lit("0")))),
    "card": lambda m: let(digits(m), lambda d: F.length(d).between(14, 19) & luhn(d)),
    "phone": lambda m: F.length(digits(m)).between(10, 15),
    "term": lambda m: F.lit(True),
}


def spans(text: Column, kind: str, pattern: Column) -> Column:
    """``start, kind_no, end, value`` of every valid match, in code points."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    empty = F.array().cast("array<struct<start:int,kind_no:int,end:int,value:string>>")

    def placed(both: Column) -> Column:
        start = lambda done, i: done["at"] + F.get(both["gaps"], i)
        step = lambda done, i: let(
            F.struct(start(done, i).alias("start"), F.get(both["found"], i).alias("value")),
            lambda m: F.struct(
                (m["start"] + F.length(m["value"])).alias("at"),
                F.array_append(done["spans"], F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), (m["start"] + F.length(m["value"])).alias("end"), m["value"].alias("value"))).alias("spans"),
            ),
        )
        none = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
        every = F.sequence(F.lit(0), F.size(both["found"]) - 1)
        return F.filter(F.aggregate(every, none, step, lambda done: done["spans"]), lambda m: VALID[kind](m["value"]))

    found = let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.when(F.size(m) > 0, let(F.struct(m.alias("found"), gaps.alias("gaps")), placed)).otherwise(empty))
    return F.when(F.contains(text, F.lit(NEEDS[kind])), found).otherwise(empty) if kind in NEEDS else found


def disclosing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Terms that give away an entity found next to them, by counts over all documents.

    ``P(entity | term)`` is the share of the documents with the term that hold it near the entity.
    For rare terms it is smoothed: the more of the entity's surroundings lack the term, the more
    documents without the entity are added.  Copies of a surrounding count once.
    """
    start, end = F.col("entity.start"), F.col("entity.end")
    before = F.substring("text", F.greatest(start - NEAR, F.lit(1)), F.least(start, F.lit(NEAR + 1)))
    after = F.substring("text", end + 1, F.lit(NEAR + 1))
    # One more character on each side tells whether the outermost word is whole.
    before = F.when(start > NEAR, F.regexp_replace(before, r"(?U)^\w+", "")).otherwise(before)
    after = F.when(F.length(after) > NEAR, F.regexp_replace(after, r"(?U)\w+\z", "")).otherwise(after)
    around = found.select("doc_id", "text", F.explode("base").alias("entity")).select(
        "doc_id", F.xxhash64("entity.kind_no", F.lower("entity.value")).alias("entity"), F.lower(F.concat(before, F.lit(" | "), after)).alias("near")
    )
    terms = F.explode(F.array_distinct(F.regexp_extract_all("near", F.lit(rf"(?U)\b{TERM}\b"), F.lit(0))))
    places = [F.count_distinct("near"), F.count_distinct("doc_id")]
    met = around.select("doc_id", "entity", F.xxhash64("near").alias("near"), terms.alias("term")).groupBy("entity", "term")
    met = stored(met.agg(places[0].alias("surroundings"), places[1].alias("together")), "entity-terms")
    entities = around.groupBy("entity").agg(places[0].alias("all_surroundings"), places[1].alias("all_together"))
    held = docs.select("doc_id", F.explode(F.array_distinct(F.split(F.lower("text"), r"(?U)[\W\d_]+"))).alias("term"))
    total = held.groupBy("term").agg(F.count("*").alias("total"))
    shared = F.greatest(F.col("surroundings") / F.col("all_surroundings"), F.col("together") / F.col("all_together"))
    unseen = F.when(F.col("surroundings") < RARE_SURROUNDINGS, UNSEEN * (1 - shared)).otherwise(0.0)
    doubt = -F.log2(F.col("together") / (F.col("total") + unseen))
    # Terms too common for any smoothing to matter go before the entities are joined.
    likely = met.join(total, "term").filter(-F.log2(F.col("together") / F.col("total")) <= MOST_DOUBT_BITS)
    return stored(likely.join(entities, "entity").filter(doubt <= MOST_DOUBT_BITS).select("term").distinct(), "disclosing")


def personal_data(docs: DataFrame) -> DataFrame:
    """Entities and disclosing terms of every text, and the text with them generalised.

    Adds to ``doc_id`` the arrays ``base`` and ``terms`` of ``start, kind_no, end, value`` (code
    points, end exclusive, ``kind_no`` into ``KINDS``) and ``safe_text``, where each span is replaced
    by its kind.  Terms inside an entity are not reported again.  One row per input row; a null
    text counts as empty; rows with a null ``doc_id`` get their entities but no terms.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = F.array_sort(F.concat(*(spans(F.col("text"), kind, F.lit(pattern)) for kind, pattern in PATTERNS.items())))
    with_base = docs.withColumn("base", base)
    found = stored(with_base.filter(F.size("base") > 0), "entities")
    disclosing = disclosing_terms(found, docs)
    held = docs.filter("doc_id is not null").select("doc_id", F.explode(F.array_distinct(F.split(F.lower("text"), r"(?U)[\W\d_]+"))).alias("term"))
    by_doc = held.join(disclosing, "term").groupBy("doc_id").agg(F.concat(F.lit(r"(?iU)\b(?:"), F.array_join(F.array_sort(F.collect_set("term")), "|"), F.lit(r")\b")).alias("pattern"))
    terms = F.when(F.col("pattern").isNotNull(), spans(F.col("text"), "term", F.col("pattern"))).otherwise(F.slice("base", 1, 0))
    apart = let(F.col("base"), lambda b: F.filter(terms, lambda t: ~F.exists(b, lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"]))))
    marked = with_base.join(by_doc, "doc_id", "left").withColumn("terms", apart)
    name = lambda span: F.concat(F.lit("<"), F.element_at(F.array(*map(F.lit, KINDS)), span["kind_no"] + 1), F.lit(">"))

    def replaced(text: Column, every: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
        step = lambda done, s: F.when(s["start"] < done["at"], done).otherwise(
            F.struct(s["end"].alias("at"), F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), name(s)).alias("text"))
        )
        return F.aggregate(every, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))

    every = F.array_sort(F.concat("base", "terms"))
    safe = F.when(F.size("base") + F.size("terms") > 0, replaced(F.col("text"), every)).otherwise(F.col("text"))
    return marked.select("doc_id", "base", "terms", safe.alias("safe_text"))


def listed(found: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind_no"] + 1), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    kinds = F.transform("base", lambda s: s["kind_no"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}") for n, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.array_sort(F.concat("base", "terms"))).alias("spans"))
