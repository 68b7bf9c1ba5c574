"""Saved searches: validation, term words and report windows.

One job serves many searches, so every later grouping, window and join is keyed by
``search_id``.  The searches table has one row per saved search; everything derived here
(one row per search, day and term word) grows with the number of searches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from media_pulse.functions.text import term_words
from media_pulse.session import checkpointed

REPORT_DAYS = 7


def searches_from_terms(spark, terms: list[str], run_date) -> DataFrame:
    """A searches table for a batch of typed terms and one run date.

    Each search id is ``pmod(xxhash64(term, run_date), 2^31)``, so rerunning the same
    batch gives the same ids and a repeated term counts once; two different terms that collide on an id are both marked
    invalid by :func:`register_searches` rather than silently merged."""
    rows = spark.createDataFrame([(t,) for t in terms], "term string").distinct()
    return rows.select(
        F.pmod(F.xxhash64("term", F.lit(run_date)), F.lit(1 << 31)).cast("bigint")
        .alias("search_id"),
        "term",
        F.lit(run_date).cast("date").alias("run_date"),
    )


def typed_searches(typed: DataFrame) -> DataFrame:
    """Searches for typed terms: each distinct ``term`` and ``run_date`` under an id of its own.

    Outer spaces of a term are dropped and inner runs of spaces become one; terms without a
    word give no search.  Ids are hashes from 0 to 2^31 - 1.  Of searches that get the same id all
    but the first try their next hash, until no id is taken twice."""
    rows = typed.select(F.regexp_replace(F.trim("term"), " +", " ").alias("term"), "run_date").where(
        F.size(term_words("term")) > 0).distinct().withColumn("attempt", F.lit(0))
    same_id = Window.partitionBy("search_id").orderBy("attempt", "term", "run_date")
    while True:
        named = rows.withColumn("search_id", F.pmod(F.xxhash64("term", "run_date", "attempt"), F.lit(1 << 31)))
        placed = checkpointed(named.withColumn("place", F.row_number().over(same_id)))
        if placed.where("place > 1").isEmpty():
            return placed.select("search_id", "term", "run_date")
        rows = placed.select("term", "run_date", F.expr("attempt + if(place > 1, 1, 0)").alias("attempt"))


def register_searches(searches: DataFrame) -> DataFrame:
    """Derive each term's words and mark which searches a job may serve.

    A search is valid when its term has at least one word and no other row shares its
    ``search_id``.  Rows with the same term and run date under different ids are both
    kept; they are separate report runs.
    """
    same_id = Window.partitionBy("search_id")
    return (
        searches.select(
            F.col("search_id").cast("bigint").alias("search_id"),
            "term",
            "run_date",
            term_words("term").alias("term_words"),
        )
        .withColumn(
            "valid",
            (F.size("term_words") > 0) & (F.count(F.lit(1)).over(same_id) == 1),
        )
    )


def valid_searches(searches: DataFrame) -> DataFrame:
    """Registered searches that a job may serve."""
    return register_searches(searches).filter("valid").drop("valid")


def search_days(searches: DataFrame, ndays: int = REPORT_DAYS) -> DataFrame:
    """One row per valid search and report day: ``run_date - ndays`` .. ``run_date - 1``."""
    return valid_searches(searches).select(
        "search_id",
        F.explode(
            F.sequence(F.date_sub("run_date", ndays), F.date_sub("run_date", 1))
        ).alias("day"),
    )


def shared_days(valid: DataFrame, ndays: int = REPORT_DAYS) -> DataFrame:
    """One row per valid search and report day, with the distinct ``words`` of its term and
    ``lead_id``, the smallest id of the searches that want the same words on that day.

    Such searches select the same texts, so these need to be found only once, for the lead.
    ``batch`` is equal for searches with the same words whose run dates fall into the same stretch of
    ``ndays`` days, so the searches of one day belong to two batches at most."""
    days = valid.select(
        "search_id",
        F.array_sort(F.array_distinct("term_words")).alias("words"),
        F.floor(F.unix_date("run_date") / ndays).alias("stretch"),
        F.explode(
            F.sequence(F.date_sub("run_date", ndays), F.date_sub("run_date", 1))
        ).alias("day"),
    )
    return days.select("search_id", "words", "day", F.xxhash64("words", "stretch").alias("batch"),
                       F.min("search_id").over(Window.partitionBy("words", "day")).alias("lead_id"))
