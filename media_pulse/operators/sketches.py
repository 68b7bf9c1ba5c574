"""Approximate counting for very large report windows.

* Distinct posts per search and day use Spark's HyperLogLog++ (``approx_count_distinct``),
  whose per-group state is a few kilobytes however many posts a day holds.
* Top words use Spark's frequent-items sketch (``approx_top_k_accumulate``).  It tracks a fixed number of
  words per search and merges across tasks, so neither a task nor the shuffle grows with the
  window; a count is off by at most a share of the search's words that falls with that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_SD = 0.01
# Words tracked per search; keeps the error of a count below 0.1% of the search's words.
TRACKED_WORDS = 10_000


def approx_daily_volume(rows: DataFrame, id_col: str = "post_id",
                        rsd: float = RELATIVE_SD) -> DataFrame:
    """Estimated number of distinct ids per search and day (repeats never inflate it)."""
    return rows.groupBy("search_id", "day").agg(
        F.approx_count_distinct(id_col, rsd).cast("bigint").alias("n_est"))


def word_sketches(word_rows: DataFrame, *keys: str, tracked: int = TRACKED_WORDS) -> DataFrame:
    """A frequent-items ``sketch`` of the words of each search, and for each of ``keys``."""
    return word_rows.groupBy("search_id", *keys).agg(
        F.call_function("approx_top_k_accumulate", F.col("word"), F.lit(tracked)).alias("sketch"))


def top_of_sketches(sketches: DataFrame, k: int = 10, tracked: int = TRACKED_WORDS) -> DataFrame:
    """Approximate top ``k`` words per search with counts ``n_est``, ranked by count, then word,
    from all :func:`word_sketches` of the search."""
    merged = sketches.groupBy("search_id").agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(tracked)).alias("sketch"))
    top = merged.select("search_id", F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k)).alias("top"))
    rank = F.row_number().over(
        Window.partitionBy("search_id").orderBy(F.col("n_est").desc(), F.col("word")))
    return (
        top.select("search_id", F.inline("top").alias("word", "n_est"))
        .select("search_id", rank.cast("int").alias("rank"), "word",
                F.col("n_est").cast("bigint").alias("n_est"))
    )


def approx_top_words(word_rows: DataFrame, k: int = 10, tracked: int = TRACKED_WORDS) -> DataFrame:
    """:func:`top_of_sketches` of the words themselves."""
    return top_of_sketches(word_sketches(word_rows, tracked=tracked), k, tracked)
