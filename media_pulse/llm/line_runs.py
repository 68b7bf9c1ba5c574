"""Removal of line runs that repeat across a corpus, by a distributed suffix array.

The corpus is read as one sequence of line ids.  Prefix doubling ranks its suffixes by their first
1, 2, 4, ... lines; suffixes of equal rank form an interval whose common prefix is at least that
long.  Instead of a number from a global sort, an interval is named after its first position in
the corpus, so each round is a join and an aggregation by name, and a name also tells where the
earliest copy stands.  Suffixes that are alone in their interval drop out at once.

Whether a run repeats only matters from ``min_words`` words on, so doubling ends after a number of
rounds that depends on this parameter alone.  Shorter lines are boilerplate if many texts hold them,
which a count tells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from media_pulse.session import checkpointed, counted_broadcast

MIN_WORDS = 40
# A single line repeats, however short its run, if so many texts hold it.
MIN_TEXTS = 6
# Shorter lines, such as headings, brackets and list marks, belong to the text around them.
MIN_LINE_WORDS = 5
_SPACE = " \t\n\x0b\f\r"


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   min_words: int = MIN_WORDS, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Lines that belong to a later copy of a repeated run of lines.

    A run is a stretch of consecutive lines of one text with at least ``min_words`` words in all, or a
    single line of at least ``MIN_LINE_WORDS`` words that ``min_texts`` texts or more hold.
    Lines without a word are skipped, and white space at the ends of a line does not count.  A run
    is a later copy if the same lines stand earlier in the corpus, in the order of keys and, in a
    text, of lines.  Every line so keeps its first occurrence.  Rows whose key is null are not
    compared; a repeated key counts as one text whose lines interleave.

    Returns ``key``, ``line`` (counted from 0 over all lines of the text) and ``run_words``, the words of the
    stretch of later copies around the line.  Fewer than ``min_words`` mark short boilerplate.
    """
    lines = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.posexplode(F.split(F.col(text).cast("string"), "\n")).alias("line", "content"))
    worded = lines.select("key", "line", F.btrim("content", F.lit(_SPACE)).alias("content")).where("content <> ''")
    hashed = checkpointed(worded.select(
        "key", "line", F.xxhash64("content").alias("h1"), F.xxhash64(F.lit(1), "content").alias("h2"),
        F.size(F.split("content", f"[{_SPACE}]+")).alias("words")))
    place = F.struct("key", "line")
    first = hashed.groupBy("h1", "h2").agg(F.min(place).alias("name"), F.max(place).alias("last"))
    repeats = checkpointed(hashed.join(first.where("name < last").drop("last"), ["h1", "h2"])
                           .select("key", "line", "words", "name"))
    found = _later_copies(_runs(hashed, repeats), min_words).unionAll(_common_lines(repeats, min_texts))
    return found.groupBy("key", "line").agg(F.max("run_words").alias("run_words"))


def _common_lines(repeats: DataFrame, min_texts: int) -> DataFrame:
    """Later copies of the lines that many texts hold."""
    long_enough = repeats.where(F.col("words") >= MIN_LINE_WORDS)
    # Counted by text first, so that a line that all texts hold is not gathered in one task.
    texts = long_enough.select("name", "key").distinct().groupBy("name").agg(F.count("*").alias("texts"))
    common = checkpointed(texts.where(F.col("texts") >= min_texts).select("name"))
    return long_enough.join(counted_broadcast(common), "name").where(F.struct("key", "line") > F.col("name")).select(
        "key", "line", F.col("words").cast("long").alias("run_words"))


def _runs(hashed: DataFrame, repeats: DataFrame) -> DataFrame:
    """Repeated lines with ``at``, the index among the text's lines with words."""
    held = hashed.join(repeats.select("key").distinct(), "key", "left_semi")
    at = F.row_number().over(Window.partitionBy("key").orderBy("line"))
    return checkpointed(held.select("key", "line", at.alias("at")).join(repeats, ["key", "line"]))


def _later_copies(runs: DataFrame, min_words: int) -> DataFrame:
    spans = _shortest_runs(runs, min_words)
    here = F.struct("key", "at")
    # Rank by the first 2**k lines: interval names of level k, for suffixes that are not alone.
    level = runs.select("key", "at", F.col("name").alias("rank"))
    covered = None
    k = 0
    while True:
        length = 1 << k
        due = spans.where((F.col("length") >= length) & (F.col("length") < 2 * length))
        # A run of any length is known by the ranks of the two halves that cover it.
        tail = level.select("key", (F.col("at") + length).alias("end"), F.col("rank").alias("tail"))
        known = (due.withColumn("end", F.col("at") + F.col("length")).join(level, ["key", "at"])
                 .join(tail, ["key", "end"]).select("key", "at", "length", "rank", "tail"))
        first = known.groupBy("rank", "tail", "length").agg(F.min(here).alias("first"), F.max(here).alias("last"))
        copies = (known.join(first.where("first < last"), ["rank", "tail", "length"])
                  .where(here > F.col("first")).select("key", "at", "length"))
        covered = copies if covered is None else covered.unionAll(copies)
        if 2 * length > min_words or spans.where(F.col("length") >= 2 * length).isEmpty():
            break
        ahead = level.select("key", (F.col("at") - length).alias("at"), F.col("rank").alias("ahead"))
        pairs = level.join(ahead, ["key", "at"])
        names = pairs.groupBy("rank", "ahead").agg(F.min(here).alias("name"), F.max(here).alias("last"))
        level = checkpointed(pairs.join(names.where("name < last"), ["rank", "ahead"])
                             .select("key", "at", F.col("name").alias("rank")))
        k += 1
    gone = covered.select("key", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at")).distinct()
    stretch = F.col("at") - F.row_number().over(Window.partitionBy("key").orderBy("at"))
    return gone.join(runs, ["key", "at"]).withColumn("stretch", stretch).select(
        "key", "line", F.sum("words").over(Window.partitionBy("key", "stretch")).alias("run_words"))


def _shortest_runs(runs: DataFrame, min_words: int) -> DataFrame:
    """From every repeated line, forwards and backwards, the shortest run of repeated lines with
    enough words.  Together these runs cover exactly the repeated runs that are long enough."""
    by_text = Window.partitionBy("key").orderBy("at")
    chain = runs.withColumn("chain", F.col("at") - F.row_number().over(by_text))
    in_chain = Window.partitionBy("key", "chain").orderBy("at")
    total = chain.withColumn("sum", F.sum("words").over(in_chain))
    # Each line has a word, so a shortest run has at most min_words lines.
    near = in_chain.rowsBetween(0, min_words - 1)
    back = in_chain.rowsBetween(1 - min_words, 0)
    ends = total.select("key", "at", "words", "sum",
                        F.collect_list("sum").over(near).alias("after"),
                        F.collect_list(F.col("sum") - F.col("words")).over(back).alias("before"))
    enough_after = F.size(F.filter("after", lambda s: s - F.col("sum") + F.col("words") < min_words)) + 1
    enough_before = F.size(F.filter("before", lambda s: F.col("sum") - s < min_words)) + 1
    forwards = ends.where(enough_after <= F.size("after")).select("key", "at", enough_after.alias("length"))
    backwards = ends.where(enough_before <= F.size("before")).select(
        "key", (F.col("at") - enough_before + 1).alias("at"), enough_before.alias("length"))
    return checkpointed(forwards.unionAll(backwards).distinct())


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        min_words: int = MIN_WORDS, min_texts: int = MIN_TEXTS) -> DataFrame:
    """``docs`` without the later copies of repeated line runs (see :func:`repeated_lines`).

    The other lines of a text stay as they are, in order.  A text that loses all of its lines with
    words goes; texts that were empty or null before stay.  Columns are those of ``docs``.
    """
    gone = repeated_lines(docs, key, text, min_words, min_texts).groupBy("key").agg(
        F.collect_set("line").alias("_gone")).withColumnRenamed("key", "_key")
    marked = docs.join(gone, F.col(key) == F.col("_key"), "left")
    kept = marked.withColumn("_left", F.when(F.col("_gone").isNotNull(), _without(F.col(text), F.col("_gone"))))
    stays = F.col("_gone").isNull() | (F.btrim("_left", F.lit(_SPACE)) != "")
    columns = [F.coalesce("_left", text).alias(text) if c == text else F.col(c) for c in docs.columns]
    return kept.where(stays).select(*columns)


def _without(text: Column, gone: Column) -> Column:
    """``text`` without the lines numbered in ``gone``."""
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    # The one-element array evaluates the split once and binds it for the inner function.
    return F.get(F.transform(F.array(F.split(text, "\n")), rest), 0)
