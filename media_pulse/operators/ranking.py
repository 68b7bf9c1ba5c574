"""Top-N rows per group that stays spread out when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from media_pulse.session import bounded_broadcast, checkpointed, counted_broadcast, ensure_group_limit

DEFAULT_SALTS = 32


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    spread_col: str, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Keep the first ``n`` rows of every ``keys`` group under ``order`` (a total order).

    The cut runs twice: first within (group, salt) where the salt is a hash of
    ``spread_col`` into ``salts`` buckets, then within the group.  The group's first
    ``n`` rows are always among the first ``n`` of their salt bucket, so the result is
    exact; a group holding a third of all rows is cut by ``salts`` tasks and its final
    task sees at most ``n * salts`` rows.  Both cuts are ``row_number`` filters that
    Spark also applies map-side (``WindowGroupLimit``)."""
    ensure_group_limit(df.sparkSession, n)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread_col)), F.lit(salts)))
    first = (
        salted.withColumn("_rn", F.row_number().over(
            Window.partitionBy(*keys, "_salt").orderBy(*order)))
        .filter(F.col("_rn") <= n)
        .drop("_rn", "_salt")
    )
    return (
        first.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        .filter(F.col("_rn") <= n)
        .drop("_rn")
    )


def first_n_wide_rows(df: DataFrame, keys: list[str], order: Column, n: int,
                      groups: int | None = None) -> DataFrame:
    """:func:`top_n_per_group` for rows with long texts, which are not shuffled.

    ``order`` is one value, different for all rows of a group.  Only the keys and this value are
    ranked; each group's last value within ``n`` then tells, where a row is, whether it stays.
    ``df`` is read twice.  ``groups`` is the largest number of groups there can be; without it they
    are counted first."""
    ranked = top_n_per_group(df.select(*keys, order.alias("_at")), keys, [F.col("_at")], n, "_at")
    last = ranked.groupBy(*keys).agg(F.max("_at").alias("_last"))
    last = counted_broadcast(checkpointed(last)) if groups is None else bounded_broadcast(last, groups)
    return (df.withColumn("_at", order).join(last, keys)
            .filter(F.col("_at") <= F.col("_last")).select(*df.columns))
