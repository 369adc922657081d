"""Find item pairs that co-occur in multiple baskets, without enumerating pairs in large baskets.

Two filters prune the candidates, and neither drops a valid pair.

Prefix filter, as used in set-similarity joins: two items that share two baskets also share one
that is the largest basket of neither. Each item's largest basket is therefore excluded from
candidate generation and checked afterwards, only for the candidate pairs. A basket with a million
items then costs a million rows instead of a million squared.

Sparse item filter: an item in a few large baskets is "sparse", meaning it is cheaper to pair its
baskets than to pair it with co-occurring items. Two sparse items qualify only if they share a pair
of baskets, so they need not be compared in any other basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from stallwise.operators.joins import Lookup, join_lookup, spread_join
from stallwise.sources.scratch import stage


def _build_item_stats(basket_items_df: DataFrame) -> Lookup:
    """Build a lookup of ``baskets``, ``largest`` and ``is_sparse`` for multi-basket items."""
    sizes_df = basket_items_df.groupBy("basket").agg(count("*").alias("size"))
    basket_count = count("*")
    neighbor_count = F.sum("size") - F.max("size")
    item_stats_df = (
        join_lookup(
            basket_items_df, sizes_df.filter(col("size") > 1), ["basket"], "left"
        )
        .fillna(1, "size")
        .groupBy("item")
        .agg(
            basket_count.alias("baskets"),
            F.max(struct("size", "basket")).alias("largest"),
            (basket_count < neighbor_count / basket_count).alias("is_sparse"),
        )
    )
    return Lookup(item_stats_df.filter(col("baskets") > 1), ["item"])


def _filter_with_sparse_partner(sparse_df: DataFrame) -> DataFrame:
    """Keep sparse item rows whose basket is in a basket pair shared with another sparse item."""
    left, right = (
        sparse_df.select("item", col("basket").alias(name)) for name in ("one", "other")
    )
    basket_pairs_df = stage(
        spread_join(left, right, ["item"]).filter(col("one") < col("other"))
    )
    shared_pairs_df = (
        basket_pairs_df.groupBy("one", "other").count().filter(col("count") > 1)
    )
    matched_df = join_lookup(
        basket_pairs_df, shared_pairs_df, ["one", "other"], "left_semi"
    )
    return matched_df.select(
        explode(array("one", "other")).alias("basket"), "item"
    ).distinct()


def _generate_candidate_pairs(
    basket_items_df: DataFrame, item_stats: Lookup
) -> DataFrame:
    """Return each pair ``item_a < item_b`` once per basket in which it passes both filters."""
    is_largest = (col("basket") == col("largest.basket")).alias("is_largest")
    flagged_df = stage(
        item_stats.attach(basket_items_df).select(
            "basket", "item", "is_sparse", is_largest
        )
    )
    sparse_matches_df = _filter_with_sparse_partner(
        flagged_df.filter("is_sparse")
    ).withColumn("found", lit(True))
    prefix_df = stage(
        flagged_df.filter(~col("is_largest"))
        .join(sparse_matches_df, ["basket", "item"], "left")
        .select(
            "basket", "item", (col("is_sparse") & isnull("found")).alias("is_loner")
        )
    )
    pairable_df = prefix_df.filter(~col("is_loner")).select(
        "basket", col("item").alias("host")
    )
    return (
        spread_join(prefix_df, pairable_df, ["basket"])
        .filter(col("is_loner") | (col("item") < col("host")))
        .select(
            least("item", "host").alias("item_a"),
            greatest("item", "host").alias("item_b"),
        )
    )


def find_repeated_pairs(basket_items_df: DataFrame) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least two baskets.

    ``basket_items_df`` must contain distinct (``basket``, ``item``) rows and is read several times.
    In the result, ``shared`` is the co-occurrence count, and ``baskets_a`` and ``baskets_b`` are
    each item's total basket count.
    """
    item_stats = _build_item_stats(basket_items_df)
    pair_counts_df = (
        _generate_candidate_pairs(basket_items_df, item_stats)
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("shared"))
    )
    # Stage the counts unless the lookup is broadcast, because a salted join reads them twice.
    candidates_df = pair_counts_df if item_stats.is_small else stage(pair_counts_df)
    for suffix in ("_a", "_b"):
        candidates_df = item_stats.attach(
            candidates_df, names={c: c + suffix for c in item_stats.rows.columns}
        )

    # Of the two excluded baskets, only the smaller can also contain the other item.
    a_is_smaller = col("largest_a") <= col("largest_b")
    probe_df = candidates_df.withColumns(
        {
            "basket": least("largest_a", "largest_b")["basket"],
            "item": when(a_is_smaller, col("item_b")).otherwise(col("item_a")),
        }
    )
    membership_df = basket_items_df.withColumn("found", lit(1))
    shared_count = col("shared") + coalesce("found", lit(0))
    return (
        probe_df.join(membership_df, ["basket", "item"], "left")
        .filter(shared_count >= 2)
        .select(
            "item_a", "item_b", shared_count.alias("shared"), "baskets_a", "baskets_b"
        )
    )
