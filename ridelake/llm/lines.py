"""Removing lines that repeat an earlier line of the corpus, exactly or with one word changed.

Short lines are taken as a sequence of characters instead of words.

Equal lines meet by their hash.  For near-equal ones every line is entered under
the hashes of the line without one word each, its deletion neighbourhood; lines
one word apart share such an entry.  Two lines one word apart also share their
first or their last words, nearly half of the line, so only lines that share
such an end with another are entered, and unique text costs two hashes a line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.workspace import Workspace
from ridelake.operators.lookups import bounded_broadcast

#: A line must have this many words for one of them to differ; in shorter lines one character may.
LEAST_WORDS = 8
#: A short line must have this many characters for one of them to differ: in "yes" it makes another word.
LEAST_CHARACTERS = 8
#: Documents with possible near-equal lines up to which their ids are sent to all tasks instead of moving all texts.
BROADCAST_ROWS = 200_000


def _ends(length: Column, first: Callable[[Column], Column], last: Callable[[Column], Column]) -> Column:
    """Hashes of the ``first`` and the ``last`` words of a line of ``length`` words, nearly half of it each.

    The words of a short line are its characters.  Where one word differs, one of the two ends is equal.  Their size changes
    with every eighth word of ``length``; such a line also gets the ends of a
    line shorter by a word.
    """

    def pair(size: Column) -> list[Column]:
        return [
            F.xxhash64(F.lit("first"), size, first(size)),
            F.xxhash64(F.lit("last"), size, last(size)),
        ]

    size = (F.floor(length / 8) * 4).cast("int")
    return F.when((length % 8 == 0) & (length > 8), F.array(*pair(size), *pair(size - 4))).otherwise(F.array(*pair(size)))


def _document() -> Column:
    """What a document is known by: its ``doc_id``, or its text if that is NULL; those without an id come last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), F.coalesce("doc_id", F.xxhash64("text")).alias("id"))


def _line_ends(line: Column, words: Column, least_words: int) -> Column:
    """The ends of a line of so many ``words``, NULL if it is too short for anything to differ."""
    cut = lambda size: F.call_function("substring_index", line, F.lit(" "), size)
    letters = F.char_length(line)
    return F.when(words >= least_words, _ends(words, cut, lambda size: cut(-size))).when(
        letters >= LEAST_CHARACTERS, _ends(letters, lambda size: F.left(line, size), lambda size: F.right(line, size))
    )


def _words(line: Column, least_words: int) -> Column:
    """The words of a line, or the characters of a short one, each after a space, which no word has."""
    words = F.split(line, " ")
    letters = F.transform(F.split(line, ""), lambda letter: F.concat(F.lit(" "), letter))
    return F.when(F.size(words) >= least_words, words).otherwise(letters)


def _text_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.trim("line") != "")


def _near_repeats(firsts: DataFrame, docs: DataFrame, work: Workspace, least_words: int) -> DataFrame:
    """Those of ``firsts`` that are one word, or in short lines one character, away from an earlier one."""
    ends = firsts.select("doc_id", "line_no", F.posexplode("ends").alias("part", "end"))
    shared = work.save(ends.groupBy("end").agg(F.count("*").alias("lines")).where("lines > 1").select("end"))
    candidates = work.save(
        ends.join(shared, "end").groupBy("doc_id", "line_no")
        .agg(F.max(F.col("part") % 2 == 0).alias("first"), F.max(F.col("part") % 2 == 1).alias("last"))
        .groupBy("doc_id").agg(F.collect_list(F.struct("line_no", "first", "last")).alias("chosen"))
    )
    lines = work.save(
        docs.join(bounded_broadcast(candidates, BROADCAST_ROWS), "doc_id").dropDuplicates(["doc_id"])
        .select("doc_id", "chosen", F.split("text", "\n").alias("lines"))
        .select("doc_id", "lines", F.inline("chosen"))
        .select(
            "doc_id", "line_no", "first", "last",
            _words(F.get("lines", "line_no"), least_words).alias("words"),
        )
    )

    here = Window.partitionBy("doc_id", "line_no").orderBy("position")
    line = here.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # the hash of a line combines those of its words with their places; without a word, later ones move up by one
    missing = (
        lines.select("doc_id", "line_no", "first", "last", F.size("words").alias("length"), F.posexplode("words").alias("position", "word"))
        .select(
            "doc_id", "line_no", "first", "last", "length", "position",
            F.xxhash64("word", "position").alias("kept"),
            F.xxhash64("word", F.col("position") - 1).alias("moved"),
        )
        .withColumns({
            "whole": F.bit_xor("kept").over(line), "all_moved": F.bit_xor("moved").over(line),
            "kept_so_far": F.bit_xor("kept").over(so_far), "moved_so_far": F.bit_xor("moved").over(so_far),
        })
        .withColumn("hash", F.expr("kept_so_far ^ kept ^ all_moved ^ moved_so_far"))
    )
    position, length = F.col("position"), F.col("length")
    # the word that differs lies outside the end that is shared, which may be that of a line shorter by a word
    end = F.floor((length - 1) / 8) * 4
    missing = work.save(
        missing.where((F.col("first") & (position >= end)) | (F.col("last") & (position < length - end)) | (position == 0))
        .select(
            "doc_id", "line_no", "position",
            F.xxhash64("length", "position", "hash").alias("changed"),
            F.xxhash64(length - 1, "hash").alias("shorter"),
            F.when(position == 0, F.xxhash64("length", "whole")).alias("whole"),
        )
    )
    place = F.struct("doc_id", "line_no", "position")
    changed = missing.groupBy("changed").agg(F.min(place).alias("other"), F.count("*").alias("lines")).where("lines > 1")
    whole = missing.where("whole IS NOT NULL").select(
        F.col("whole").alias("shorter"), F.struct("doc_id", "line_no", F.lit(-1).alias("position")).alias("other")
    )
    pairs = (
        missing.join(changed, "changed").select(place.alias("one"), "other")
        .unionByName(missing.join(whole, "shorter").select(place.alias("one"), "other"))
        .select(F.greatest("one", "other").alias("later"), F.least("one", "other").alias("earlier"))
        .where("later.doc_id <> earlier.doc_id OR later.line_no <> earlier.line_no")
        .distinct()
    )

    def with_words(pairs: DataFrame, side: str) -> DataFrame:
        own = lines.select(F.struct("doc_id", "line_no").alias("at"), F.col("words").alias(f"{side}_words"))
        return pairs.join(own, F.struct(f"{side}.doc_id", f"{side}.line_no") == F.col("at")).drop("at")

    def remaining(side: str) -> Column:
        """The words of one line of a pair, without the one that may differ."""
        words, at = F.col(f"{side}_words"), F.col(f"{side}.position")
        return F.when(at < 0, words).otherwise(F.concat(F.slice(words, F.lit(1), at), F.slice(words, at + 2, F.size(words))))

    repeats = work.save(
        with_words(with_words(pairs, "later"), "earlier")
        .where(remaining("later") == remaining("earlier"))
        .select("later.doc_id", "later.line_no")
        .distinct()
    )
    work.drop(shared, candidates, lines, missing)
    return repeats


def dedupe_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per row of ``docs``: its text without repeated lines, and how many lines it had and lost.

    A line goes if the corpus has it earlier, or has an earlier line from which
    it differs by one word that is changed, added or left out, given that it has
    ``least_words`` words or more.  In shorter lines one character may differ,
    given eight characters or more.  Earlier means a smaller ``doc_id``, or a
    line further up in the same document.  Words are what single spaces
    separate.  Blank lines stay and do not count.  A NULL text stays NULL and an
    empty one empty.  Rows that repeat a ``doc_id`` count as one document.  Rows
    whose ``doc_id`` is NULL come after all others and are a document for each
    different text.  Only ``doc_id`` and ``text`` are read.
    """
    return _deduped(docs.select("doc_id", "text"), least_words).select(
        "doc_id", "_text", F.col("_lines").alias("n_lines"), F.col("_dropped").alias("n_dropped")
    ).withColumnRenamed("_text", "text")


def _kept_lines(docs: DataFrame, least_words: int) -> DataFrame:
    """``(doc_id, kept)``: the numbers of the lines of each document that are no repeats, blank ones left out."""
    work = Workspace(docs.sparkSession, "lines")
    # counting spaces is much cheaper than cutting every line of the corpus into words
    spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    firsts = work.save(
        _text_lines(docs)
        .select(
            "doc_id", "line_no", "line", (spaces + 1).alias("length"),
            F.xxhash64("line").alias("same"), F.xxhash64(F.lit(1), "line").alias("same2"),
        )
        .withColumn("ends", _line_ends(F.col("line"), F.col("length"), least_words))
        .groupBy("same", "same2")
        .agg(F.min(F.struct("doc_id", "line_no", "ends")).alias("first"))
        .select("first.*")
    )
    repeats = _near_repeats(firsts, docs, work, least_words)
    kept = work.save(
        firsts.select("doc_id", "line_no").join(repeats, ["doc_id", "line_no"], "left_anti")
        .groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")).alias("kept"))
    )
    work.drop(firsts, repeats)
    return kept


def _deduped(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with ``_text``, its text without repeated lines, and ``_lines`` and ``_dropped``, which count them.

    The texts move once, to meet the numbers of the lines they keep.
    """
    kept = _kept_lines(docs.select(_document().alias("doc_id"), "text"), least_words)
    is_text = lambda line: F.trim(line) != ""
    blank = F.filter(F.sequence(F.lit(0), F.size("_split") - 1), lambda i: ~is_text(F.get("_split", i)))
    rebuilt = F.array_join(F.transform(F.array_sort(F.concat("_kept", blank)), lambda i: F.get("_split", i)), "\n")
    return (
        docs.withColumn("_document", _document())
        .join(kept.select(F.col("doc_id").alias("_document"), F.col("kept").alias("_kept")), "_document", "left")
        .withColumn("_kept", F.coalesce("_kept", F.array().cast("array<int>")))
        .withColumn("_split", F.split("text", "\n"))
        .withColumn("_lines", F.coalesce(F.size(F.filter("_split", is_text)), F.lit(0)).cast("long"))
        .withColumn("_dropped", F.col("_lines") - F.size("_kept"))
        .withColumn("_text", F.when(F.col("_dropped") == 0, F.col("text")).otherwise(rebuilt))
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed; a document goes when every line of it was a repeat.

    ``n_chars``, where there is one, is counted anew for texts that changed.
    """
    changed = F.col("_dropped") > 0
    columns = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(changed, F.length("_text")).otherwise(F.col("n_chars")).cast(dict(docs.dtypes)["n_chars"])
    return _deduped(docs).where("_dropped = 0 OR _dropped < _lines").withColumns(columns).select(*docs.columns)
