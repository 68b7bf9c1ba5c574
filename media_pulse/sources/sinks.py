"""Sinks: staged collector files and the report tables a dashboard reads.

Report tables are exported with the dashboard's camel-case column names and tagged
with ``searchId``.  On a columnar sink every run has folders of its own, and a log tells
which run is current for a search, so jobs never return or replace each other's rows; a
relational sink (JDBC) appends.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from media_pulse.session import matching_paths, path_exists, write_partitions

# Export layout of each report table: our column name -> the dashboard's column name,
# in the dashboard's column order.
EXPORT_COLUMNS: dict[str, dict[str, str]] = {
    "searches": {"search_id": "searchId", "term": "word", "run_date": "date"},
    "twitterDaily": {
        "search_id": "searchId", "rt_pos": "rtPos", "rt_neg": "rtNeg", "fav_pos": "favPos",
        "fav_neg": "favNeg", "pos_pct": "tweetsPosPercentage",
        "neg_pct": "tweetsNegPercentage", "day": "date",
    },
    "twitterFrequentWords": {"search_id": "searchId", "word": "word", "weight": "weight"},
    "newsDaily": {
        "search_id": "searchId", "pos_pct": "newsPosPercentage",
        "neg_pct": "newsNegPercentage", "day": "date",
    },
    "wordsContents": {"search_id": "searchId", "word": "word", "weight": "weight"},
    "wordsTitles": {"search_id": "searchId", "word": "word", "weight": "weight"},
    "newsPosSources": {"search_id": "searchId", "source": "sources"},
    "newsNegSources": {"search_id": "searchId", "source": "sources"},
    "newsResultsPerDay": {"search_id": "searchId", "results": "results", "day": "date"},
    "trendsRelatedQueries": {"search_id": "searchId", "query": "query", "weight": "weight"},
    "trendsInterest": {"search_id": "searchId", "day": "date", "weight": "weight"},
}

# Types of the exported columns, by the dashboard's column name.
EXPORT_TYPES: dict[str, str] = {
    "searchId": "bigint", "word": "string", "date": "date", "rtPos": "double",
    "rtNeg": "double", "favPos": "double", "favNeg": "double",
    "tweetsPosPercentage": "double", "tweetsNegPercentage": "double", "weight": "double",
    "newsPosPercentage": "double", "newsNegPercentage": "double", "sources": "string",
    "results": "bigint", "query": "string",
}
# Trend weights are whole numbers.
EXPORT_TYPE_OVERRIDES: dict[tuple[str, str], str] = {
    ("trendsRelatedQueries", "weight"): "int",
    ("trendsInterest", "weight"): "int",
}

REPORT_TABLES = tuple(EXPORT_COLUMNS)


def export_type(table: str, column: str) -> str:
    return EXPORT_TYPE_OVERRIDES.get((table, column), EXPORT_TYPES[column])


def export_schema(table: str) -> str:
    """DDL schema of one exported table."""
    return ", ".join(f"{c} {export_type(table, c)}" for c in EXPORT_COLUMNS[table].values())


def export_frame(df: DataFrame, table: str) -> DataFrame:
    """Rename and order ``df``'s columns as the dashboard expects for ``table``."""
    mapping = EXPORT_COLUMNS[table]
    return df.select(*[F.col(ours).cast(export_type(table, theirs)).alias(theirs)
                       for ours, theirs in mapping.items()])


JDBC_CONF = "spark.media_pulse.reports.jdbc."


def jdbc_settings(spark: SparkSession) -> tuple[str, dict] | None:
    """The relational mirror named in the session (``spark.media_pulse.reports.jdbc.url``
    plus optional ``.user``, ``.password`` and ``.driver``), or ``None``."""
    url = spark.conf.get(JDBC_CONF + "url", None)
    if not url:
        return None
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(JDBC_CONF + key, None)
        if value:
            props[key] = value
    return url, props


# Log of finished runs: which run holds the rows of a search, for each report table.
RUNS = "_runs"
_RUNS_SCHEMA = "report string, searchId bigint, run string"


RUN_NAMES = "r[0-9]*"


def new_run_id() -> str:
    """A unique name for one run; later runs sort after earlier ones."""
    return f"r{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def append_report(df: DataFrame, target: str, table: str, jdbc_url: str | None = None,
                  jdbc_properties: dict | None = None) -> str | None:
    """Store one report table as a run of its own (see :func:`append_reports`), or with
    ``jdbc_url`` append its rows to the relational table of that name."""
    if jdbc_url:
        export_frame(df, table).write.jdbc(jdbc_url, table, mode="append",
                                           properties=jdbc_properties or {})
        return None
    return append_reports({table: df}, target)


def append_reports(tables: dict[str, DataFrame], target: str, parallel: int = 4,
                   searches: DataFrame | None = None) -> str:
    """Store report tables as one run and return the run's id.

    Every run writes new folders (``<table>/run=<id>``), so it never touches the rows of
    another job.  As its last step the run is recorded for the searches it covers: the ids
    in ``searches``, also those without rows, or else the ids that occur in each table.  A run
    that stops earlier stays invisible.  The writes are independent Spark jobs; they are
    submitted from a few threads so that small tables do not leave the cluster idle.

    When the session names a relational mirror (:func:`jdbc_settings`), the stored rows are
    also appended there."""
    target = target.rstrip("/")
    run = new_run_id()
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for done in [pool.submit(export_frame(df, name).write.parquet, f"{target}/{name}/run={run}")
                     for name, df in tables.items()]:
            done.result()
    spark = next(iter(tables.values())).sparkSession
    mirror = jdbc_settings(spark)
    covered = None
    for name in tables:
        rows = exported_rows(spark, target, name, run)
        if mirror is not None:
            rows.write.jdbc(mirror[0], name, mode="append", properties=mirror[1])
        ids = rows.select("searchId") if searches is None else searches.select("search_id")
        part = ids.distinct().select(F.lit(name), F.col(ids.columns[0]).cast("bigint"), F.lit(run))
        covered = part if covered is None else covered.unionAll(part)
    covered.toDF("report", "searchId", "run").coalesce(1).write.mode("append").parquet(f"{target}/{RUNS}")
    return run


def exported_rows(spark: SparkSession, target: str, table: str, run: str | None = None) -> DataFrame:
    """Stored rows with the dashboard's column names: those of one run, or for every
    search those of the latest run that covered it."""
    target = target.rstrip("/")
    stored = spark.read.schema(f"{export_schema(table)}, run string").parquet(f"{target}/{table}")
    if run is not None:
        rows = stored.where(F.col("run") == run)
    else:
        latest = (spark.read.schema(_RUNS_SCHEMA).parquet(f"{target}/{RUNS}")
                  .where(F.col("report") == table).groupBy("searchId").agg(F.max("run").alias("run")))
        rows = stored.join(latest, ["searchId", "run"], "left_semi")
    return rows.select(*EXPORT_COLUMNS[table].values())


def read_report(spark: SparkSession, target: str, table: str, run: str | None = None) -> DataFrame:
    """:func:`exported_rows` with our column names: search id first, then the day when
    the table has one, then the rest in export order."""
    mapping = EXPORT_COLUMNS[table]
    ours = [o for o in mapping if o not in ("search_id", "day")]
    first = ["search_id", "day"] if "day" in mapping else ["search_id"]
    return exported_rows(spark, target, table, run).select(
        *[F.col(mapping[o]).alias(o) for o in first + ours])


def report_exists(spark: SparkSession, target: str, table: str) -> bool:
    """Whether a run has stored this table."""
    target = target.rstrip("/")
    return path_exists(spark, f"{target}/{RUNS}") and path_exists(spark, f"{target}/{table}")


STAGED_POST_FIELDS = ["term", "post_id", "favorites", "retweets", "day", "text"]
STAGED_ARTICLE_FIELDS = ["term", "title", "day", "total_results", "source", "content"]


def write_staged(rows: DataFrame, target: str, fields: list[str], gathered: bool = False) -> None:
    """Write one tab-separated file per search (``search_id=<id>/part-*.csv``).

    Fields holding a tab, quote or line break are quoted with inner quotes doubled;
    spaces are never trimmed.  Each search's rows go to one task (the daily caps bound
    them), unless they are ``gathered`` in one partition already, and dynamic partition overwrite
    swaps a search's folder whole on rerun."""
    lines = rows.select("search_id", *[F.col(f).cast("string") for f in fields])
    write_partitions(
        lines if gathered else lines.repartition("search_id"),
        target, "search_id", fmt="csv", sep="\t", quote='"', escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, header=False,
        emptyValue='""')


# Stand-in the CSV parser reports for an unquoted empty field, so that it can be told
# apart from a quoted empty string: null is written as nothing, '' as "".
_UNQUOTED_EMPTY = "\u0000"


def read_staged(spark: SparkSession, target: str, fields: list[str]) -> DataFrame:
    """Read staged files back as text fields plus ``search_id`` from the folder name.  Of a
    folder that holds several runs the latest is read.

    An unquoted empty field is null and a quoted one ("") is the empty string."""
    schema = ", ".join(f"{f} string" for f in fields) + ", search_id bigint"
    target = max(matching_paths(spark, f"{target}/{RUN_NAMES}"), default=target)
    return (spark.read.schema(schema)
            .option("sep", "\t").option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _UNQUOTED_EMPTY).option("emptyValue", "")
            .option("mode", "FAILFAST")
            .csv(target))
