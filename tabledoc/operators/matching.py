"""Distinct counts over a many-to-many join, avoiding row explosion on shared join keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabledoc.functions.columns import as_column
from tabledoc.operators.joins import lookup_join
from tabledoc.operators.ranking import top_rows
from tabledoc.sources.scratch import materialize

# A key in more groups than this is worth counting once instead of once per group.
WIDELY_SHARED = 16
# The number of heavy keys that fit in a bigint bitmask. Any others use a regular join, with the same result.
HEAVY_KEYS = 63


def count_matches(
    members_df: DataFrame,
    facts_df: DataFrame,
    *,
    on: str,
    group: str,
    label: str,
    item: str
) -> DataFrame:
    """Count matches between group members and labelled facts on a join key; no column may be null.

    Returns one row per ``group`` and ``label``: ``member_count`` counts the group's members that have a fact with
    the label, and ``item_count`` the distinct ``item`` values of those facts.

    A key that has many facts and is shared by many groups, such as a service address, would explode the join.
    Items and groups are therefore reduced to bitmasks of these heavy keys, and only distinct masks are joined. An
    item is counted for a group under the heaviest key they share, or else through a regular join on the other keys.
    """
    links_df = (
        members_df.groupBy(as_column(on), as_column(group))
        .count()
        .toDF("key", "group", "members")
    )
    facts_df = (
        facts_df.select(*map(as_column, (on, label, item)))
        .toDF("key", "label", "item")
        .distinct()
    )

    if _has_shared_keys(members_df, on):
        links_df = materialize(links_df)
        facts_df = materialize(facts_df)
        bits_df = F.broadcast(materialize(_find_heavy_keys(links_df, facts_df)))
        heavy_links_df = _with_heavy_key_masks(links_df, bits_df, "group")
        heavy_facts_df = _with_heavy_key_masks(facts_df, bits_df, "label", "item")
        light_matches_df = _match_by_key(
            links_df.join(bits_df, "key", "left_anti"),
            facts_df.join(bits_df, "key", "left_anti"),
        )
        counts_df = _count_heavy_key_matches(
            heavy_links_df, heavy_facts_df
        ).unionByName(
            _exclude_heavy_key_matches(light_matches_df, heavy_links_df, heavy_facts_df)
        )
    else:
        counts_df = _match_by_key(links_df, facts_df, costly_facts=True)
    totals_df = counts_df.groupBy("group", "label").agg(
        F.sum("members"), F.sum("items")
    )
    return totals_df.toDF(group, label, "member_count", "item_count")


def _has_shared_keys(members_df: DataFrame, on: str) -> bool:
    """Return whether any key has enough members to be widely shared. Grouping by hash keeps the check cheap."""
    return (
        not members_df.groupBy(F.xxhash64(as_column(on)))
        .count()
        .filter(F.col("count") > WIDELY_SHARED)
        .isEmpty()
    )


def _find_heavy_keys(links_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return the widely shared keys with the largest fan-out, each with a ``bit``; the heaviest gets the lowest."""
    shared_keys_df = (
        links_df.groupBy("key")
        .agg(F.count("*").alias("groups"))
        .filter(F.col("groups") > WIDELY_SHARED)
    )
    key_counts_df = shared_keys_df.join(facts_df.groupBy("key").count(), "key")
    heavy_keys_df = top_rows(
        key_counts_df, [F.expr("double(groups) * count").desc(), "key"], HEAVY_KEYS
    )
    return heavy_keys_df.selectExpr("key", "shiftleft(1L, place - 1) AS bit")


def _with_heavy_key_masks(
    df: DataFrame, bits_df: DataFrame, *entity_cols: str
) -> DataFrame:
    """Keep heavy-key rows, adding masks of all the entity's heavy keys (``set``) and those ``heavier`` than the row's."""
    masked_df = df.join(bits_df, "key").withColumn(
        "set", F.sum("bit").over(Window.partitionBy(*entity_cols))
    )
    return materialize(
        masked_df.withColumn("heavier", F.col("set").bitwiseAND(F.col("bit") - 1))
    )


def _match_by_key(
    links_df: DataFrame, facts_df: DataFrame, *, costly_facts: bool = False
) -> DataFrame:
    """For each group and label, return a row per key with its ``members`` and a row per item with ``items`` = 1."""
    matched_df = lookup_join(
        facts_df,
        links_df,
        ["key"],
        spread_by=F.struct("label", "item"),
        costly_rows=costly_facts,
    )
    by_key = ["group", "label", "key", "members"]
    by_item = ["group", "label", "item"]
    return matched_df.groupingSets([by_key, by_item], *by_key, "item").agg(
        F.expr("1 - grouping(item) AS items")
    )


def _count_heavy_key_matches(links_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """For each group, heavy key and label, count the members and the items that share no heavier key with the group."""
    item_masks_df = facts_df.groupBy(
        "bit", "label", F.col("heavier").alias("item_heavier")
    ).count()
    group_masks_df = links_df.select("bit", "heavier").distinct()
    mask_pairs_df = lookup_join(
        item_masks_df,
        group_masks_df,
        ["bit"],
        spread_by=F.struct("label", "item_heavier"),
    )
    first_match_count = F.expr("sum(if(heavier & item_heavier = 0, count, 0)) AS items")
    mask_counts_df = mask_pairs_df.groupBy("bit", "heavier", "label").agg(
        first_match_count
    )
    counts_df = lookup_join(
        links_df, mask_counts_df, ["bit", "heavier"], spread_by="group"
    )
    return counts_df.select("group", "label", "members", "items")


def _exclude_heavy_key_matches(
    matches_df: DataFrame, links_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Return the non-heavy-key matches, subtracting items already counted for the same group under a heavy key."""
    item_masks_df = facts_df.filter("heavier = 0").select(
        "label", "item", F.col("set").alias("item_set")
    )
    group_masks_df = links_df.filter("heavier = 0").select("group", "set")
    matches_df = materialize(matches_df)
    masked_df = lookup_join(
        matches_df.filter("items = 1"),
        item_masks_df,
        ["label", "item"],
        spread_by="group",
    )
    duplicates_df = lookup_join(
        masked_df, group_masks_df, ["group"], spread_by="item"
    ).filter("item_set & set != 0")
    corrections_df = duplicates_df.selectExpr("group", "label", "members", "-items")
    return matches_df.select("group", "label", "members", "items").union(corrections_df)
