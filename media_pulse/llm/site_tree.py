"""Main text of web pages, by a style tree of each site.

Pages of one host are merged into a tree of element styles.  A node of the tree matters if its
pages present it in different ways or fill it with different content; what looks and reads the same
on page after page is part of the site, not of the article.  Importance is an entropy, so it needs
only counts.  Branches of low importance are then taken off every page.
"""

from __future__ import annotations

import html
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from media_pulse.session import checkpointed, counted_broadcast

# A node is judged by its content from this many pages on; on fewer pages all content counts.
MIN_PAGES = 5
MIN_IMPORTANCE = 0.3

_TAG = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_SPACE = re.compile(r"\s+")

# Elements that never hold article text, and names in class, id or role that say the same.  A name counts
# as a whole: "site-header" is a header, but "has-sidebar" and "comments-open" describe what lies around.
_OUTSIDE = frozenset("nav header footer aside button dialog menu input label option".split())
_PART = (r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe"
         r"|nav[a-z]*|menu|breadcrumbs?|header|footer|sidebar|side|widget|related|share|social|comments?|replies|respond"
         r"|contentinfo|complementary|search|login)")
_PLACE = (r"(?:site|page|main|top|bottom|post|article|inner|list|items?|box|bar|area|section|block|slot|links?|container"
          r"|wrapper|form|text|body|[0-9]+)")
_OUTSIDE_NAME = re.compile(rf"(?<!\S)(?:{_PLACE}[_-]+)*{_PART}(?:[_-]+(?:{_PART}|{_PLACE}))*(?!\S)", re.I)
# Elements that hold the article whatever their names say.
_HOLDS_ARTICLE = frozenset("html body main article".split())
# Elements that lie within a line of text; all others begin a new block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
# A head holds no text but that of elements skipped above, and its end may be left out.
_EMPTY = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
# Open elements that a new one of the same kind ends.
_ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())


def page_blocks(source: str) -> list[tuple[str, str, bool]]:
    """The text blocks of a page in order: style path, text, and whether a mark-up rule excludes it.

    A form is excluded unless it wraps the main content: a main or article element, or more than half of
    the text that no other rule excludes.
    """
    blocks: list[tuple[str, str, bool, int]] = []
    # Tag, style, whether excluded, and the number of the outermost form around it, 0 for none.
    stack: list[tuple[str, str, bool, int]] = []
    parts: list[str] = []
    forms = 0
    wrapping: set[int] = set()

    def close_block() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            path = "/".join(style for tag, style, *_ in stack if tag not in _INLINE)
            blocks.append((path, text, *(stack[-1][2:] if stack else (False, 0))))

    at = 0
    for found in _TAG.finditer(source):
        parts.append(source[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            close_block()
        if found[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                if tag in _INLINE and any(t not in _INLINE for t, *_ in stack[depth:]):
                    continue
                del stack[depth:]
        elif tag not in _EMPTY and not found[4].endswith("/"):
            if tag in _ENDS_ITSELF:
                while stack and (stack[-1][0] == tag or stack[-1][0] in _INLINE):
                    ended = stack.pop()[0] == tag
                    if ended:
                        break
            names = " ".join(n.strip("\"'") for n in _NAME.findall(found[4]))
            outside, form = stack[-1][2:] if stack else (False, 0)
            if tag in _HOLDS_ARTICLE:
                if not outside:
                    wrapping.add(form)
            else:
                outside = outside or tag in _OUTSIDE or bool(_OUTSIDE_NAME.search(names))
            if tag == "form" and not form:
                forms += 1
                form = forms
            stack.append((tag, f"{tag}.{names}" if names else tag, outside, form))
    parts.append(source[at:])
    close_block()
    held = Counter()
    for _, text, outside, form in blocks:
        held[form] += 0 if outside else len(text)
    wrapping |= {form for form, size in held.items() if 2 * size > held.total()}
    return [(path, text, outside or form > 0 and form not in wrapping) for path, text, outside, form in blocks]


@F.udf(ArrayType(StructType().add("path", "string").add("text", "string").add("outside", "boolean")), useArrow=True)
def _blocks(source: str):
    return page_blocks(source or "")


def style_importance(blocks: DataFrame) -> DataFrame:
    """How much each node of each host's tree varies from page to page.

    ``blocks``: ``host``, ``page``, ``version``, ``path``, ``text``.  Pages of one ``version`` have equal content and
    count once, so that an article under many addresses does not look like a part of the site.

    Returns ``host``, ``path``, ``pages`` and ``importance``: the larger of the entropy of presentations
    (number of blocks in a page) and of contents, each as a share of the entropy if all differed.
    """
    copies = blocks.groupBy("host", "path", "version", "page").agg(
        F.count("*").alias("presentation"), F.sum(F.xxhash64("text") % 2_147_483_647).alias("content"))
    on_page = copies.groupBy("host", "path", "version").agg(
        F.min(F.struct("presentation", "content")).alias("first")).select("host", "path", "first.*")

    def entropy(column: str) -> DataFrame:
        # Counted by value first, so that a large site is not gathered in one task.
        times = on_page.groupBy("host", "path", column).agg(F.count("*").alias("n"))
        return times.groupBy("host", "path").agg(
            F.sum("n").alias("pages"), (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias(column))

    both = entropy("content").join(entropy("presentation").drop("pages"), ["host", "path"])
    share = F.greatest("content", "presentation") / F.log(F.greatest("pages", F.lit(2)))
    return both.select("host", "path", "pages", share.alias("importance"))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html",
              min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """The article text of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments go by their mark-up;
    other branches go if they hardly vary on at least ``min_pages`` different pages of their host.  Character
    references are decoded, white space inside a block becomes one space, and blocks are joined by
    one space in page order.

    Returns one row per input row: the key, the url, and ``text``, empty if nothing is left or the page
    is null.  Pages without a host are judged as one site.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url).cast("string"), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"),
                        _blocks(F.col(source).cast("string")).alias("blocks"))
    inside = F.filter("blocks", lambda b: ~b["outside"])
    single = rows.select("host", F.xxhash64("key", "url").alias("page"), F.xxhash64(inside).alias("version"),
                         F.explode(inside).alias("block")).select("host", "page", "version", "block.path", "block.text")
    dull = checkpointed(style_importance(single).where(
        (F.col("pages") >= min_pages) & (F.col("importance") < min_importance)).groupBy("host").agg(
        F.collect_set("path").alias("dull")))
    kept = F.filter(inside, lambda b: ~F.coalesce(F.array_contains("dull", b["path"]), F.lit(False)))
    return rows.join(counted_broadcast(dull), "host", "left").select(
        F.col("key").alias(key), F.col("url").alias(url),
        F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text"))
