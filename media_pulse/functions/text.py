"""Column expressions for words, terms and line cleanup.

All of them are built-in Spark SQL expressions, so they run inside whole-stage codegen.
Words follow one rule everywhere: lower-case ASCII letters only, then take the maximal
runs of ``a-z``, ``0-9`` and ``_``.  Any other character, accented letters included,
separates words, so ``Café Luma`` gives ``caf`` and ``luma``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
WORD_PATTERN = r"([a-z0-9_]+)"
# A run with the '@' before it, if any, so that mentions can be told apart.
MENTION_AWARE_PATTERN = r"(@?[a-z0-9_]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: Column | str) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(_col(c), ASCII_UPPER, ASCII_LOWER)


def words(c: Column | str) -> Column:
    """Array of the words of a text, in order, repeats kept (null for null text)."""
    return F.regexp_extract_all(ascii_lower(c), F.lit(WORD_PATTERN), 1)


def post_words(c: Column | str) -> Column:
    """Words of a post, skipping every run that directly follows '@' (a mention).

    Hashtag words stay, without the '#'."""
    runs = F.regexp_extract_all(ascii_lower(c), F.lit(MENTION_AWARE_PATTERN), 1)
    return F.filter(runs, lambda w: ~w.startswith("@"))


def term_words(term: Column | str) -> Column:
    """Words of a search term; an empty array when the term holds no word."""
    return F.coalesce(words(term), F.array().cast("array<string>"))


def staged_term(term: Column | str) -> Column:
    """A term as written into staged post files: every space becomes '%20'."""
    return F.replace(_col(term), F.lit(" "), F.lit("%20"))


def unstaged_term(term: Column | str) -> Column:
    """Undo :func:`staged_term`."""
    return F.replace(_col(term), F.lit("%20"), F.lit(" "))


def flatten_line_breaks(c: Column | str) -> Column:
    """Replace each carriage return and each line feed with one space (length kept)."""
    return F.translate(_col(c), "\r\n", "  ")


def keep_words(arr: Column, min_len: int, stop: Iterable[str],
               exclude: Column | None = None) -> Column:
    """Filter an array of words by length, a stop list and an optional per-row array
    of excluded words (the search's term words)."""
    stop_list = list(stop)

    def keep(w: Column) -> Column:
        cond = (F.length(w) >= min_len) & ~w.isin(stop_list)
        if exclude is not None:
            cond = cond & ~F.array_contains(exclude, w)
        return cond

    return F.filter(arr, keep)


def unquote_field(c: Column | str) -> Column:
    """A staged field wrapped in double quotes loses them, and each doubled quote inside
    becomes one; any other value is returned unchanged."""
    c = _col(c)
    wrapped = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    inner = F.substr(c, F.lit(2), F.length(c) - F.lit(2))
    return F.when(wrapped, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)
