"""Personal data in texts: exact patterns, and further spans that weak labelers agree on.

Emails, IP addresses, card and phone numbers are found by their patterns.
Looser patterns propose more spans.  A pattern labeler, a gazetteer and a
labeler of the words before a span vote on each; expectation-maximisation
estimates how reliable each labeler is (Dawid and Skene, 1979), and a naive
Bayes classifier trained on the resulting probabilities decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.workspace import Workspace

# Possessive quantifiers and starts at the edge of a run keep long runs of digits or letters from being tried at every
# place; \G lets a match begin where the last one ended.
_EMAIL_CHARS, _START = "A-Za-z0-9._%+-", r"(?:\G|(?<![{0}]))"
#: Kinds with an exact pattern, in the order in which they are listed where they start together.
PATTERNS = {
    "email": _START.format(_EMAIL_CHARS) + rf"[{_EMAIL_CHARS}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _START.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser patterns, whose matches are only proposed.
PROPOSALS = {
    "local_phone": r"(?<![0-9+-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    "written_email": r"[A-Za-z0-9._]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,64}(?:\x20?[\[(]dot[\])]\x20?[A-Za-z0-9-]{1,64})+",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,40}[0-9])(?=[0-9_-]{0,40}[A-Za-z])[A-Za-z0-9_-]{24,128}(?![A-Za-z0-9_-])",
}
#: A quick test that every text with a match of the kind passes.
_MAY_HAVE = {"email": "@", "ip": ".", "phone": "+", "written_email": "dot"}
#: Words that name personal data or stand beside it, looked for just before a span.
CONTEXT_WORDS = "phone|telephone|tel|mobile|fax|call|email|e-mail|mail|contact|token|password|secret|key|login|account"
#: Values known to stand for no one: documentation hosts and numbers, and common placeholders.
PLACEHOLDERS = r"(?i)example|sample|placeholder|your[_-]|xxxx|(?:^|\D)0{3}\D|1234567|([0-9a-f])\1{7}"
LABELERS = ("pattern", "gazetteer", "context")


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    small = F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$"))
    return (
        F.when(kind == "ip", small)
        .when(kind == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _matches(docs: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Every match of ``pattern`` with its place, counted in characters, and the words around it."""
    text = F.col("text")
    if kind in _MAY_HAVE:
        docs = docs.where(text.contains(_MAY_HAVE[kind]))
    cut = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    ).where(F.size("found") > 0)
    around = F.arrays_zip(
        F.col("found").alias("value"),
        F.transform("between", lambda b: F.length(b)).alias("gap"),
        F.transform("between", lambda b: F.right(b, F.lit(40))).alias("before"),
    )
    before = Window.partitionBy("doc_id", "row").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("value")).over(before)
    return (
        cut.select("doc_id", "row", F.posexplode(around).alias("nth", "match")).select("doc_id", "row", "nth", "match.*")
        .where("value IS NOT NULL")
        .withColumn("end", end)
        .select("doc_id", F.lit(kind).alias("kind"), (F.col("end") - F.length("value")).alias("start"), "end", "value", "before")
    )


def _votes(spans: DataFrame) -> DataFrame:
    """One column for each labeler: 1 for personal data, 0 against it, NULL for no opinion."""
    value, digits = F.col("value"), F.length(F.regexp_replace("value", "[^0-9]", ""))
    strict = F.col("kind").isin(*PATTERNS) | (
        F.when(F.col("kind") == "secret", value.rlike("^[0-9a-f]{32,64}$|^[A-Z0-9]{16,}$") & (digits >= 6)).otherwise(True)
    )
    return spans.withColumns({
        "pattern": strict.cast("int"),
        "gazetteer": F.when(value.rlike(PLACEHOLDERS), 0),
        "context": F.when(F.col("before").rlike(rf"(?i)\b(?:{CONTEXT_WORDS})\b[^A-Za-z0-9]*(?:[a-z]{{1,5}}[^A-Za-z0-9]+)?$"), 1)
        .when(F.col("before").rlike(r"(?i)\b(?:id|isbn|version|sku|order|invoice|page)\b\W*$"), 0),
    })


def estimate_reliability(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 50) -> dict[tuple, float]:
    """The probability of personal data for each pattern of votes, from how often each pattern occurs.

    Labelers err independently of each other; their rates of error and the
    share of true spans are fitted by expectation-maximisation.
    """
    right = [[0.8, 0.8] for _ in LABELERS]  # of false and of true spans
    prior = 0.5
    belief: dict[tuple, float] = {}
    for _ in range(rounds):
        for votes, _ in patterns:
            odds = math.log(prior / (1 - prior))
            for (no, yes), vote in zip(right, votes):
                if vote is not None:
                    odds += math.log(yes / (1 - no)) if vote else math.log((1 - yes) / no)
            belief[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        total = sum(n for _, n in patterns)
        prior = (1 + sum(n * belief[v] for v, n in patterns)) / (2 + total)
        for i in range(len(right)):
            for truth in (0, 1):
                share = [(n * (belief[v] if truth else 1 - belief[v]), v[i] == truth) for v, n in patterns if v[i] is not None]
                # four imagined votes of five right keep the meaning of "true" from turning round
                right[i][truth] = (4 + sum(w for w, agrees in share if agrees)) / (5 + sum(w for w, _ in share))
    return belief


def _features(spans: DataFrame) -> Column:
    digits = F.length(F.regexp_replace("value", "[^0-9]", ""))
    return F.array(
        F.concat(F.lit("kind "), "kind"),
        F.concat(F.lit("length "), F.least(F.floor(F.length("value") / 4), F.lit(16)).cast("string")),
        F.concat(F.lit("digits "), F.floor(8 * digits / F.length("value")).cast("string")),
        F.concat(F.lit("before "), F.regexp_extract("before", r"([=:\"'(]?)\s*$", 1)),
        F.concat(F.lit("word "), F.lower(F.regexp_extract("before", rf"(?i)\b({CONTEXT_WORDS})\b\W*$", 1))),
    )


def _classified(spans: DataFrame, work: Workspace) -> DataFrame:
    """Those proposed spans that the trained classifier takes for personal data."""
    voted = work.save(_votes(spans).withColumn("features", _features(spans)))
    patterns = [(tuple(row[name] for name in LABELERS), row["n"]) for row in voted.groupBy(*LABELERS).agg(F.count("*").alias("n")).collect()]
    belief = estimate_reliability(patterns)
    if not belief:
        return voted.where("false")
    chance = F.coalesce(*(
        F.when(_same_votes(votes), F.lit(p)) for votes, p in belief.items()
    ))
    trained = voted.withColumn("chance", chance)
    yes, no = trained.agg(F.sum("chance"), F.sum(1 - F.col("chance"))).first()
    # one imagined span, divided like all others, keeps rare features neutral
    odds = (F.col("yes") + yes / (yes + no)) / yes / ((F.col("no") + no / (yes + no)) / no)
    weights = (
        trained.select("chance", F.explode("features").alias("feature")).groupBy("feature")
        .agg(F.sum("chance").alias("yes"), F.sum(1 - F.col("chance")).alias("no"))
        .select("feature", F.log(odds).alias("weight"))
        .collect()  # features are few: each is one of a fixed set of values
    )
    weight = F.create_map(*(F.lit(x) for row in weights for x in (row["feature"], row["weight"])))
    score = F.aggregate("features", F.lit(math.log(yes / no)), lambda total, f: total + weight[f])
    return trained.where(~F.col("kind").isin(*PATTERNS)).where(score > 0)


def _same_votes(votes: tuple[int | None, ...]) -> Column:
    same = F.lit(True)
    for name, vote in zip(LABELERS, votes):
        same = same & (F.col(name).isNull() if vote is None else F.col(name).eqNullSafe(F.lit(vote)))
    return same


def personal_spans(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its ``base`` spans, by exact pattern, and ``added`` ones, by the classifier.

    A span has ``start``, ``end`` (the first character after it) and ``kind``;
    both lists are in order of start, then kind.  Matches of one pattern do not
    overlap.  Added spans do not overlap base ones.  A NULL or empty text has no
    spans.  Rows that share a ``doc_id`` get the spans of all of them.
    """
    docs = docs.select("doc_id", "text")
    work = Workspace(docs.sparkSession, "personal-data")
    known = docs.where("text <> ''")
    kinds = [*PATTERNS, *PROPOSALS]
    spans = None
    for kind, pattern in (PATTERNS | PROPOSALS).items():
        found = _matches(known, kind, pattern)
        found = found.where(_valid(F.col("kind"), F.col("value"))) if kind in PATTERNS else found
        spans = found if spans is None else spans.unionByName(found)
    spans = work.save(spans)
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")).cast("int")
    span = F.struct("start", order.alias("order"), "end", "kind")

    def listed(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("doc_id").agg(F.array_sort(F.collect_set(span)).alias(name))

    base = listed(spans.where(F.col("kind").isin(*PATTERNS)), "base")
    added = listed(_classified(spans, work), "added")
    apart = lambda a: ~F.exists("base", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"]))
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
    return (
        docs.select("doc_id").join(base.join(added, "doc_id", "full"), "doc_id", "left")
        .select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("added", none).alias("added"))
        .withColumn("added", F.filter("added", apart))
    )
