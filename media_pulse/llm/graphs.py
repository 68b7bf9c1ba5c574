"""Groups of linked rows: connected components, and links found in shared buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from media_pulse.session import checkpointed, counted_broadcast


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``edges``: two long columns ``a`` and ``b``; null ends and loops are ignored, repeated
    links count once.  Returns ``id`` and ``component``, its smallest reachable id.

    Alternates two steps until every node hangs on its root: tie each node's larger
    neighbours to its smallest one, then its smaller neighbours and itself.  Both only
    aggregate by node and join the minimum back, so a hub with many links is split by the
    skew handling of the join and is never gathered in one task.
    """
    ends = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = checkpointed(ends.where("u > v").distinct())
    while True:
        node = links.select("u", F.lit(1).alias("below"), F.lit(0).alias("above")).unionAll(
            links.select("v", F.lit(0), F.lit(1)))
        unsettled = node.groupBy("u").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
        if unsettled.where("below + above > 1").isEmpty():
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(
                links.select("v", "v").distinct())
        both = links.unionAll(links.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = checkpointed(small.unionAll(least.select("u", F.col("m").alias("v"))).distinct())


def linked_groups(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                  may_link: Callable[[str, str], Column] | None = None) -> DataFrame:
    """Components of the nodes that share a bucket and pass ``verify``.

    ``members``: ``bucket``, ``id`` (long), ``rank`` (the lowest is compared first) and any
    columns that ``may_link(x, y)`` needs, given two table aliases.  ``verify`` takes pairs
    ``a`` < ``b`` and returns those that are linked.

    A bucket is not expanded into all of its pairs.  Its first member is compared with the
    rest, and whoever is linked with it needs no comparison with one another, since they are
    in one component already.  Only members that are still apart are compared further, with
    eight times as many hubs each time, until no two of them are left untested.  So no link that
    changes a component is lost.  Returns ``id`` and ``component`` as
    :func:`connected_components`.
    """
    first = members.groupBy("bucket").agg(
        F.min(F.struct("rank", "id")).alias("hub"), F.min("id").alias("low"), F.max("id").alias("high"))
    first = first.where("low < high").select("bucket", F.col("hub.id").alias("hub_id"))
    hubs = members.join(first, "bucket").where("id = hub_id").drop("hub_id")
    links = checkpointed(verify(_pairs(hubs, members, may_link, F.expr("x.id <> y.id"))))
    groups = checkpointed(connected_components(links))

    def apart(rows: DataFrame) -> DataFrame:
        """Members of the buckets that hold several components, with their component."""
        named = rows.drop("component").join(groups, "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
        mixed = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        return named.join(mixed.where("low < high").select("bucket"), "bucket")

    place = F.row_number().over(Window.partitionBy("bucket").orderBy("rank", "id"))
    rest = checkpointed(apart(members.join(first.select("bucket"), "bucket", "left_semi")).withColumn("place", place))
    low, high = 1, 8
    while not rest.where(F.col("place") > low).isEmpty():
        hubs = rest.where(F.col("place").between(low, high - 1))
        found = checkpointed(verify(_pairs(hubs, rest, may_link, F.expr(
            "x.place < y.place and x.component <> y.component"))))
        if not found.isEmpty():
            links = links.unionAll(found)
            groups = checkpointed(connected_components(links))
            rest = checkpointed(apart(rest))
        low, high = high, 8 * high
    return groups


def _pairs(hubs: DataFrame, members: DataFrame, may_link, differ: Column) -> DataFrame:
    on = (F.col("x.bucket") == F.col("y.bucket")) & differ
    if may_link is not None:
        on &= may_link("x", "y")
    return checkpointed(hubs.alias("x").join(members.alias("y"), on).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose ``sets`` (``id``, ``n``, distinct ``elements``) have a Jaccard
    similarity of at least ``similarity`` percent."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = sets.join(counted_broadcast(ends), "id", "left_semi")
    left = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("elements").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("elements").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").where(
        common * (100 + similarity) >= (F.col("n_a") + F.col("n_b")) * similarity).select("a", "b")
