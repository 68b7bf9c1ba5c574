"""Conversations rebuilt from messages that quote one another.

Quote marks at the start of lines give each line a level.  What a message quotes at the first level
is what its original wrote itself, so hashes of normalised passages link the two.  Replies are then
ordered below what they answer, and the quotes are taken out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from media_pulse.session import checkpointed

# A single quoted line only identifies its original from this many words on.
MIN_LINE_WORDS = 5

_MARKS = r"^[ \t]*(>[> \t]*)"
# A line that announces a quote, as mail programs write it.
_ATTRIBUTION = r"(?i)^.{0,200}\b(wrote|writes|schrieb|escribió|a écrit)[ \t]*:[ \t]*$"


def _plain(text: Column) -> Column:
    """Lower-case words only, so that line breaks, spacing and punctuation do not matter."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _parsed(text: Column) -> Column:
    """Each line's quote level and its text behind the marks, without attribution lines."""
    lines = F.transform(F.split(F.regexp_replace(text, r"\r\n?", "\n"), "\n"), lambda line: F.struct(
        F.length(F.translate(F.regexp_extract(line, _MARKS, 1), " \t", "")).alias("level"),
        F.regexp_replace(line, _MARKS, "").alias("text")))
    return F.filter(lines, lambda line: ~line["text"].rlike(_ATTRIBUTION))


def _at(level: int) -> Column:
    return F.transform(F.filter("lines", lambda line: line["level"] == level), lambda line: line["text"])


def _passages(own: str, context: str, lines: str) -> Column:
    """Hashes that stand for what was written: with what it answers, alone, and line by line."""
    def entry(kind: int, *parts: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.xxhash64(F.lit(kind), *parts).alias("hash"))

    whole = F.array(F.when(F.col(context) != "", entry(0, F.col(own), F.col(context))), entry(1, F.col(own)))
    single = F.transform(F.filter(F.transform(lines, _plain), lambda x: F.size(F.split(x, " ")) >= MIN_LINE_WORDS),
                         lambda x: entry(2, x))
    return F.when(F.col(own) != "", F.filter(F.concat(whole, single), lambda e: e.isNotNull())).otherwise(
        F.array().cast("array<struct<kind:int,hash:bigint>>"))


def link_quotations(messages: DataFrame, key: str = "message_id", text: str = "text",
                    sent: str = "sent_at") -> DataFrame:
    """Reply order of messages, found by what they quote, and their text without quotes.

    A message answers the earlier one whose own words it quotes at the first level: best together with
    what that one quoted itself, else all of its words, else a line of them.  Of equal originals the
    earliest counts (by ``sent``, then key).  Null texts are empty; rows with a null key or time are
    left out; of rows that repeat a key the earliest stays.  ``key`` is unique otherwise, and an integer.

    Returns ``key``, ``parent`` (null for the first message), ``conversation`` (the key of its first
    message), ``depth`` (replies up to there) and ``text``.  Sorted by conversation, depth and time,
    every message stands below the one that it answers.
    """
    rows = messages.where(F.col(key).isNotNull() & F.col(sent).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(sent).alias("sent"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    first = rows.groupBy("id").agg(F.min(F.struct("sent", "text")).alias("row")).select("id", "row.*")
    parsed = first.select("id", "sent", _parsed(F.col("text")).alias("lines")).select(
        "id", "sent", *[_at(k).alias(f"lines_{k}") for k in range(3)])
    told = checkpointed(parsed.select("*", *[_plain(F.array_join(f"lines_{k}", " ")).alias(f"words_{k}") for k in range(3)]))
    place = F.struct("sent", "id")
    offered = told.select(place.alias("original"), F.explode(_passages("words_0", "words_1", "lines_0")).alias("passage"))
    # One original for each passage: a phrase that everyone writes is not joined with all who quote it.
    originals = offered.groupBy("passage").agg(F.min("original").alias("original"))
    asked = told.select("id", place.alias("own"), F.explode(_passages("words_1", "words_2", "lines_1")).alias("passage"))
    answers = asked.join(originals, "passage").where("original < own").groupBy("id").agg(
        F.min(F.struct("passage.kind", "original")).alias("best")).select("id", F.col("best.original.id").alias("parent"))
    placed = _roots(told.select("id"), checkpointed(answers))
    return told.join(placed, "id").select(
        F.col("id").alias(key), "parent", "conversation", "depth", F.btrim(
            F.array_join("lines_0", "\n"), F.lit(" \t\r\n")).alias("text"))


def _roots(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """First message and depth of each, by jumps that double in length.  Parents are earlier than
    their replies, so there are no circles."""
    done = None
    open_ = parents.select("id", F.col("parent").alias("above"), F.lit(1).alias("steps"))
    while True:
        # A message whose ancestor has no parent has arrived; the others jump by their ancestor's jump.
        jumps = open_.select(F.col("id").alias("above"), F.col("above").alias("next"), F.col("steps").alias("more"))
        if done is not None:
            jumps = jumps.unionAll(done.select(F.col("id").alias("above"), F.col("above").alias("next"), F.col("steps").alias("more")))
        moved = checkpointed(open_.join(jumps, "above", "left"))
        arrived = moved.where("next is null").select("id", "above", "steps")
        done = arrived if done is None else done.unionAll(arrived)
        open_ = moved.where("next is not null").select("id", F.col("next").alias("above"), (F.col("steps") + F.col("more")).alias("steps"))
        if open_.isEmpty():
            break
    return nodes.join(parents, "id", "left").join(done, "id", "left").select(
        "id", "parent", F.coalesce("above", "id").alias("conversation"), F.coalesce("steps", F.lit(0)).alias("depth"))
