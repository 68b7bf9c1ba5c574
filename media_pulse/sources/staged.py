"""Staged collector files: validation, casts and quarantine.

Collectors land one tab-separated six-field file per search.  Each line is checked
field by field; a line that fails gets the reason of its first failing check and goes to
the quarantine instead of failing the job.  Valid lines are cast to their types.

The same column expressions serve the batch readers here and the file stream in
``media_pulse.streaming.staged``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from media_pulse.functions.text import unquote_field, unstaged_term

MAX_LONG = "9223372036854775807"
DAY_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _digits(c: Column, max_len: int) -> Column:
    return F.coalesce(c.rlike(f"^[0-9]{{1,{max_len}}}\\z"), F.lit(False))


def valid_post_id(c: Column) -> Column:
    """1 to 19 ASCII digits, at most the largest signed 64-bit value."""
    fits = (F.length(c) < 19) | (c <= F.lit(MAX_LONG))
    return _digits(c, 19) & F.coalesce(fits, F.lit(False))


def staged_day(c: Column) -> Column:
    """The date of a ``yyyy-M-d`` field (one- or two-digit month and day), or null."""
    return F.when(c.rlike(DAY_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def _present(c: Column) -> Column:
    return F.coalesce(F.length(c) > 0, F.lit(False))


def post_line_reason(lines: DataFrame) -> Column:
    """First failing check of a staged post line, or null for a valid line."""
    return (
        F.when(F.col("text").isNull(), F.lit("missing_text"))
        .when(~valid_post_id(F.col("post_id")), F.lit("bad_post_id"))
        .when(~_digits(F.col("favorites"), 18), F.lit("bad_favorites"))
        .when(~_digits(F.col("retweets"), 18), F.lit("bad_retweets"))
        .when(staged_day(F.col("day")).isNull(), F.lit("bad_day"))
    )


STAGED_POST_COLUMNS = ["search_id", "line_no", "term", "post_id", "favorites", "retweets",
                       "day", "text"]


def _checked_posts(lines: DataFrame) -> DataFrame:
    return lines.withColumn("reason", post_line_reason(lines))


def _field(name: str, quoted: bool) -> Column:
    return unquote_field(name).alias(name) if quoted else F.col(name)


def cast_post_lines(checked: DataFrame, quoted: bool = True) -> DataFrame:
    """Typed rows of valid staged post lines: '%20' in the term becomes a space and a
    quoted text loses its outer quotes and doubled inner quotes.  ``quoted=False`` is for
    lines whose reader has already removed them."""
    return checked.filter(F.col("reason").isNull()).select(
        "search_id", "line_no",
        unstaged_term("term").alias("term"),
        F.col("post_id").cast("bigint").alias("post_id"),
        F.col("favorites").cast("bigint").alias("favorites"),
        F.col("retweets").cast("bigint").alias("retweets"),
        staged_day(F.col("day")).alias("day"),
        _field("text", quoted),
    )


def rejected_post_lines(checked: DataFrame) -> DataFrame:
    """Checked post lines that fail, each with its reason."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "search_id", "line_no", "reason", F.col("post_id").alias("raw_post_id"))


def parse_staged_posts(lines: DataFrame, quoted: bool = True) -> DataFrame:
    """Valid staged post lines, cast; repeated lines are kept (see :func:`cast_post_lines`)."""
    return cast_post_lines(_checked_posts(lines), quoted)


def quarantine_staged_posts(lines: DataFrame) -> DataFrame:
    """Every invalid staged post line with the first reason it fails."""
    return rejected_post_lines(_checked_posts(lines))


def article_line_reason(lines: DataFrame) -> Column:
    """First failing check of a staged article line, or null for a valid line."""
    return (
        F.when(~_present(F.col("title")), F.lit("missing_title"))
        .when(~_present(F.col("source")), F.lit("missing_source"))
        .when(~_present(F.col("content")), F.lit("missing_content"))
        .when(~_digits(F.col("total_results"), 18), F.lit("bad_total_results"))
        .when(staged_day(F.col("day")).isNull(), F.lit("bad_day"))
    )


def _checked_articles(lines: DataFrame) -> DataFrame:
    return lines.withColumn("reason", article_line_reason(lines))


def parse_staged_articles(lines: DataFrame, quoted: bool = True) -> DataFrame:
    """Valid staged article lines, cast; quoted title and content are unquoted, unless their
    reader has already done so (``quoted=False``)."""
    return _checked_articles(lines).filter(F.col("reason").isNull()).select(
        "search_id", "line_no", "term",
        _field("title", quoted),
        staged_day(F.col("day")).alias("day"),
        F.col("total_results").cast("bigint").alias("total_results"),
        "source",
        _field("content", quoted),
    )


def quarantine_staged_articles(lines: DataFrame) -> DataFrame:
    """Every invalid staged article line with the first reason it fails."""
    return _checked_articles(lines).filter(F.col("reason").isNotNull()).select(
        "search_id", "line_no", "reason")


def parse_sentiment_corpus(corpus: DataFrame) -> DataFrame:
    """Labelled rows for training: label 0 or 4 and a text; other rows are set aside."""
    return corpus.filter(F.col("label").isin(0, 4) & F.col("text").isNotNull()).select(
        "label", "id", "text")


# --- reading the files themselves -------------------------------------------------------

_TSV_OPTIONS = {
    "sep": "\t", "quote": '"', "escape": '"', "header": False,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    # An unquoted empty field is null; a quoted one ("") is the empty string.
    "nullValue": "\u0000", "emptyValue": "", "mode": "PERMISSIVE",
}

POST_FILE_FIELDS = ["term", "post_id", "favorites", "retweets", "day", "text"]
ARTICLE_FILE_FIELDS = ["term", "title", "day", "total_results", "source", "content"]


def _read_tsv(spark, path: str, fields: list[str], has_term: bool):
    names = fields if has_term else fields[1:]
    schema = ", ".join(f"{f} string" for f in names)
    reader = spark.read.schema(schema)
    for key, value in _TSV_OPTIONS.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    if not has_term:
        df = df.withColumn("term", F.lit(None).cast("string"))
    search_id = F.regexp_extract(F.input_file_name(), r"search_id=([0-9]+)", 1)
    return df.select(
        F.when(search_id != "", search_id.cast("bigint")).alias("search_id"),
        F.lit(None).cast("bigint").alias("line_no"),
        *fields,
    )


def read_post_files(spark, path: str, has_term: bool = True) -> DataFrame:
    """Staged post files (tab-separated, quoted fields with doubled inner quotes) as
    line rows: the six text fields, the search id from a ``search_id=<id>`` folder and
    no line number.  ``has_term=False`` reads the five-field layout without the term.
    Validate and cast with :func:`parse_staged_posts` and ``quoted=False``."""
    return _read_tsv(spark, path, POST_FILE_FIELDS, has_term)


def read_article_files(spark, path: str, has_term: bool = True) -> DataFrame:
    """Staged article files as line rows; see :func:`read_post_files`."""
    return _read_tsv(spark, path, ARTICLE_FILE_FIELDS, has_term)


CORPUS_FIELDS = ["label", "id", "posted", "query", "user_name", "text"]


def read_corpus_file(spark, path: str) -> DataFrame:
    """The labelled corpus as a quoted comma-separated file without header (label, id,
    posted, query, user name, text); malformed numbers become null and are then set
    aside by :func:`parse_sentiment_corpus`."""
    schema = "label string, id string, posted string, query string, user_name string, text string"
    df = (spark.read.schema(schema).option("quote", '"').option("escape", '"')
          .option("header", False).option("mode", "PERMISSIVE").csv(path))
    return df.select(
        F.col("label").try_cast("int").alias("label"), F.col("id").try_cast("bigint").alias("id"),
        "posted", "query", "user_name", "text")
