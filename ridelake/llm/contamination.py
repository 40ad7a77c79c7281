"""Finding passages of test sets in training documents with a positional inverted index.

The index holds, for each term, the documents and word positions where it
occurs.  A phrase is looked up by its rarest term; that list is intersected,
shifted by the distance between the two terms, with the list of the second
rarest.  What remains is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.workspace import Workspace

WINDOW_WORDS = 10
#: All ASCII characters but digits and letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column) -> Column:
    """The words of ``text``: runs of ASCII letters, digits and non-ASCII characters, as they are written."""
    return F.array_remove(F.split(text, _SEPARATORS), "")


def _exact_words(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case, and no other letter changed."""
    return split_words(F.translate(text, _UPPER, _LOWER))


def token_postings(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """The index ``(term, doc_id, position)`` of ``docs``, of all terms or those of the table ``terms``.

    Terms are in lower case, that of all letters.
    """
    words = docs.select("doc_id", F.posexplode(split_words(F.col("text"))).alias("position", "word"))
    words = words.select("doc_id", "position", F.lower("word").alias("term"))
    return words if terms is None else words.join(terms, "term").select("doc_id", "position", "term")


def phrase_matches(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(phrase, doc_id, start)`` where the first and second term of a phrase stand at their distance.

    ``phrases`` has ``phrase``, two terms and their places in the phrase:
    ``rare``, ``rare_at``, ``next``, ``next_at``.
    """
    first = postings.join(phrases, F.col("term") == F.col("rare")).select(
        "phrase", "doc_id", (F.col("position") - F.col("rare_at")).alias("start"),
        F.col("next").alias("term"), (F.col("position") - F.col("rare_at") + F.col("next_at")).alias("position"),
    )
    return first.join(postings, ["term", "doc_id", "position"], "left_semi").select("phrase", "doc_id", "start")


def proximity_matches(postings: DataFrame, pairs: DataFrame, distance: int) -> DataFrame:
    """``(phrase, doc_id, position)`` of each ``rare`` term that has its ``next`` term within ``distance`` words."""
    near = F.explode(F.sequence(F.lit(-distance), F.lit(distance)))
    first = postings.join(pairs, F.col("term") == F.col("rare")).select(
        "phrase", "doc_id", F.col("position").alias("found"), F.col("next").alias("term"), near.alias("shift")
    ).withColumn("position", F.col("found") + F.col("shift"))
    met = first.where("shift <> 0").join(postings, ["term", "doc_id", "position"], "left_semi")
    return met.select("phrase", "doc_id", F.col("found").alias("position")).distinct()


def _lookups(items: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """The two rarest terms of every window of ``items``, once for all windows that share them."""
    placed = items.select("phrase", F.size("words").alias("n"), F.posexplode(F.transform("words", F.lower)).alias("at", "term"))
    counts = token_postings(docs, placed.select("term").distinct()).groupBy("term").agg(F.count("*").alias("uses"))
    length = F.least(F.lit(window), F.col("n"))
    covered = F.sequence(
        F.greatest(F.lit(0), F.col("at") - length + 1), F.least(F.col("at"), F.col("n") - length)
    )
    rarest = Window.partitionBy("phrase", "start").orderBy("uses", "at")
    windows = (
        placed.join(counts, "term")
        .select("phrase", "at", "term", "uses", length.alias("length"), F.explode(covered).alias("start"))
        .withColumn("rank", F.row_number().over(rarest))
        .withColumn("known", F.count("*").over(Window.partitionBy("phrase", "start")))
        .where("known = length AND rank <= 2")
    )
    chosen = windows.groupBy("phrase", "start").agg(
        F.min_by(F.struct("term", "at"), "rank").alias("a"), F.max_by(F.struct("term", "at"), "rank").alias("b")
    )
    return chosen.select(
        "phrase", F.col("a.term").alias("rare"), F.col("a.at").alias("rare_at"),
        F.col("b.term").alias("next"), F.col("b.at").alias("next_at"),
    ).distinct()


def _hits(words: Column, found: Column, window: int) -> Column:
    """The word positions of a document that lie in a window of the item it was ``found`` to overlap."""
    length = F.least(F.lit(window), F.size(found["words"]))
    last = F.least(F.size(found["words"]), F.size(words) - found["start"]) - length
    first = F.greatest(F.lit(0), -found["start"])
    starts = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    equal = F.filter(
        starts, lambda s: F.slice(words, s + found["start"] + 1, length) == F.slice(found["words"], s + 1, length)
    )
    return F.array_distinct(
        F.flatten(F.transform(equal, lambda s: F.sequence(s + found["start"], s + found["start"] + length - 1)))
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs``: how much of it lies in passages of ``benchmark``, and of which items.

    A passage is any ``window`` successive words of an item; an item of fewer
    words is one passage, and one without words, or with a NULL text, is none.
    ``hits`` has the positions of the document's words inside passages and
    ``items`` the ids of the items they come from, as strings in order.  A NULL
    text has no words.  Items that share an id are one in ``items``.
    """
    docs = docs.select("doc_id", "text")
    work = Workspace(docs.sparkSession, "contamination")
    items = work.save(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), _exact_words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .groupBy("words").agg(F.collect_set("item_id").alias("items"))
        .withColumn("phrase", F.xxhash64("words"))
    )
    lookups = work.save(_lookups(items, docs, window))
    terms = lookups.select(F.explode(F.array("rare", "next")).alias("term")).distinct()
    postings = work.save(token_postings(docs, terms))
    found = work.save(
        phrase_matches(postings, lookups).distinct()
        .join(items, "phrase")
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "words", "items")).alias("found"))
    )
    # few documents have a possible passage; only their texts have to meet what was found
    suspects = work.save(found.select("doc_id"))
    n_words = F.coalesce(F.size("words"), F.lit(0)).alias("n_words")
    clean = (
        docs.join(suspects, "doc_id", "left_anti")
        .select("doc_id", split_words(F.col("text")).alias("words"))
        .select("doc_id", n_words, F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    )
    checked = F.transform("found", lambda f: F.struct(_hits(F.col("words"), f, window).alias("hits"), f["items"].alias("items")))
    return clean.unionByName(
        docs.join(suspects, "doc_id", "left_semi").join(found, "doc_id")
        .select("doc_id", "found", F.coalesce(_exact_words(F.col("text")), F.array().cast("array<string>")).alias("words"))
        .select("doc_id", n_words, F.filter(checked, lambda c: F.size(c["hits"]) > 0).alias("met"))
        .select(
            "doc_id", "n_words",
            F.array_sort(F.array_distinct(F.flatten("met.hits"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten("met.items"))).alias("items"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a passage of ``benchmark``."""
    leaks = contaminated_documents(docs, benchmark).where(F.size("hits") > 0).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
