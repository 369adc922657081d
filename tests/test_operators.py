"""Compare distributed operators with brute-force results on inputs with hot keys and ties."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, repeat, spark_partition_id

from stallwise.operators.components import connected_components
from stallwise.operators.joins import Lookup, get_broadcast_threshold, spread_join
from stallwise.operators.pairs import find_repeated_pairs
from stallwise.operators.periods import PeriodIndex, split_into_cells
from stallwise.operators.quotas import (
    Quota,
    select_within_quotas,
    iter_selection_passes,
)
from stallwise.operators.ranking import exact_medians, number_rows, rank_descending
from stallwise.operators.scoring import compute_z_scores
from stallwise.operators.spans import merge_spans
from tests.support import assert_same_rows, explain_plan, values

TICK = timedelta(microseconds=1)


@pytest.fixture
def rng():
    return random.Random(7)


def skewed_keys(rng: random.Random, count: int) -> list[int]:
    """Generate random keys, about half of which are the hot key 0."""
    return [rng.choice([0, rng.randrange(1, 40)]) for _ in range(count)]


def max_partition_share(df) -> float:
    counts = Counter(values(df.withColumn("task", spark_partition_id()), "task"))
    return max(counts.values()) / counts.total()


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("2048", 2048), ("10MB", 10 << 20), ("1g", 1 << 30)],
)
def test_parses_broadcast_threshold(spark, configure, setting, size):
    configure("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(spark) == size


def test_small_lookup_is_broadcast(frame):
    lookup = Lookup(frame([(0, "zero")], "key int, label string"), ["key"])
    assert "BroadcastHashJoin" in explain_plan(lookup.attach(frame([(0,)], "key int")))


def test_large_compressible_lookup_is_not_broadcast(spark):
    df = spark.range(10_000).withColumn("label", repeat(lit("x"), 10_000))
    assert not Lookup(df, ["id"]).is_small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_distributes_hot_keys_across_partitions(
    frame, rng, as_if_large, how
):
    facts_df = frame(enumerate(skewed_keys(rng, 600) + [None] * 300), "id int, key int")
    labels_df = frame(
        [(key, key % 3) for key in [0, *range(0, 60, 2)]], "key int, label int"
    )
    lookup = Lookup(labels_df, ["key"])
    assert not lookup.is_small
    joined_df = lookup.attach(facts_df, how)
    assert_same_rows(
        joined_df.collect(), facts_df.join(labels_df, "key", how).collect()
    )
    assert max_partition_share(joined_df) < 0.3


def test_large_lookup_distributes_duplicate_rows_across_partitions(
    spark, frame, as_if_large
):
    df = spark.range(4000, numPartitions=40).select((col("id") % 1).alias("key"))
    joined_df = Lookup(
        frame([(0, "zero")], "key bigint, label string"), ["key"]
    ).attach(df)
    assert joined_df.collect() == [(0, "zero")] * 4000
    assert max_partition_share(joined_df) < 0.35


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_join_splits_all_hot_keys_when_list_limit_is_exceeded(
    spark, as_if_large, configure, monkeypatch, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr("stallwise.operators.joins.LISTED_HOT_KEYS", 3)
    df = spark.range(20 * 40).select((col("id") % 20).alias("key"), "id")
    joined_df = spread_join(df, df.toDF("key", "other_id"), ["key"])
    by_key = joined_df.withColumn("task", spark_partition_id()).groupBy("key")
    counts_df = by_key.agg(
        count_distinct("id", "other_id"), F.count("*"), count_distinct("task")
    )
    assert [
        (pairs, rows, tasks > 4) for _, pairs, rows, tasks in counts_df.collect()
    ] == [(1600, 1600, True)] * 20


def test_join_balances_partitions_when_both_sides_are_skewed(frame, rng, as_if_large):
    left_df = frame(enumerate(skewed_keys(rng, 200) + [None]), "left_id int, key int")
    right_df = frame(enumerate(skewed_keys(rng, 90) + [None]), "right_id int, key int")
    joined_df = spread_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key").collect())
    assert max_partition_share(joined_df) < 0.3


def test_global_row_numbering_uses_multiple_partitions(frame, rng, as_if_large):
    rows = list(zip(skewed_keys(rng, 400), range(400)))
    numbered_df = number_rows(
        frame(rows, "value int, id int"), [], ["value", "id"], "position"
    )
    expected = [
        (*row, position, 400) for position, row in enumerate(sorted(rows), start=1)
    ]
    assert values(numbered_df, "value", "id", "position", "group_size") == expected
    assert max_partition_share(numbered_df) < 0.45


def test_ties_share_a_rank(frame, rng, as_if_large):
    rows = [(rng.choice("aab"), value) for value in skewed_keys(rng, 300)]
    ranked_df = rank_descending(
        frame(rows, "kind string, value int"), ["kind"], "value", "rank"
    )
    expected = [
        (*row, 1 + sum(k == row[0] and v > row[1] for k, v in rows)) for row in rows
    ]
    assert_same_rows(ranked_df.collect(), expected)


def test_medians_are_exact(frame, rng, as_if_large):
    groups = defaultdict(list)
    for key in skewed_keys(rng, 300):
        groups[key].append(rng.randrange(25))
    df = frame(
        [(key, value) for key in groups for value in groups[key]], "key int, value int"
    )
    expected = [
        (key, float(statistics.median(group)), len(group))
        for key, group in groups.items()
    ]
    assert_same_rows(exact_medians(df, ["key"], "value").collect(), expected)


def test_constant_metric_has_zero_z_score_despite_floating_point_error(frame):
    df = frame([(0.1, i) for i in range(999)], "flat double, rising int").repartition(7)
    scored_df = df.withColumns(compute_z_scores(df, ["flat", "rising"]))
    assert set(values(scored_df, "flat")) == {0}
    assert statistics.stdev(values(scored_df, "rising")) == pytest.approx(1)


@pytest.mark.parametrize(("chain_length", "is_large"), [(300, False), (6, True)])
def test_connected_components_of_chain_star_and_pair(
    frame, rng, request, chain_length, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    chain = rng.sample(range(-1000, 1000), chain_length)
    star = range(2000, 2100)
    edges = [
        *pairwise(chain),
        *[(node, 2050) for node in star],
        (5000, 5001),
        (6000, 6000),
    ]
    nodes_by_component = defaultdict(list)
    components_df = connected_components(frame(edges, "a bigint, b bigint"), "a", "b")
    for node, component in values(components_df, "node", "component"):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        sorted(chain),
        list(star),
        [5000, 5001],
    ]


def reference_select_with_quotas(
    rows: list[tuple], shelf_quota: int, seller_quota: int
) -> list[int]:
    shelf_counts = Counter()
    seller_counts = Counter()
    accepted = []
    for rank, shelf, seller in rows:
        if shelf_counts[shelf] < shelf_quota and seller_counts[seller] < seller_quota:
            shelf_counts[shelf] += 1
            seller_counts[seller] += 1
            accepted.append(rank)
    return accepted


def test_quota_selection_matches_sequential_greedy_selection(frame, rng):
    rows = [
        (rank, shelf, rng.randrange(40))
        for rank, shelf in enumerate(skewed_keys(rng, 500))
    ]
    candidates_df = frame(rows, "turn int, shelf int, seller int")
    quotas = Quota(["shelf"], 3), Quota(["seller"], 2)
    selected_df = select_within_quotas(candidates_df, col("turn"), *quotas)
    assert values(selected_df, "turn") == reference_select_with_quotas(rows, 3, 2)


def test_chained_quota_conflicts_do_not_reprocess_resolved_rows(frame):
    chain = [(rank, rank // 2, (rank + 1) // 2) for rank in range(20)]
    rows = chain + [(rank, rank, rank) for rank in range(100, 600)]
    candidates_df = frame(rows, "turn int, shelf int, seller int")
    quotas = Quota(["shelf"], 1), Quota(["seller"], 1)
    accepted_dfs, pending_dfs = zip(
        *iter_selection_passes(candidates_df, col("turn"), *quotas)
    )
    accepted_ranks = sorted(rank for df in accepted_dfs for rank in values(df, "turn"))
    assert accepted_ranks == reference_select_with_quotas(rows, 1, 1)
    assert [df.count() for df in pending_dfs] == list(range(18, -1, -2))


def test_repeated_pairs_match_brute_force_counts(frame, rng, as_if_large):
    baskets = [
        sorted(set(skewed_keys(rng, rng.choice([1, 3, 5, 60])))) for _ in range(40)
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_repeated_pairs(frame(rows, "basket int, item int"))
    expected = sorted((*pair, count) for pair, count in counts.items() if count > 1)
    assert values(pairs_df, "item_a", "item_b", "shared") == expected


def test_large_basket_does_not_cause_pair_explosion(spark, frame):
    large_basket_df = spark.range(200_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    items_df = large_basket_df.union(
        frame([(1, 5), (1, 77), (1, -1)], "basket int, item bigint")
    )
    assert values(find_repeated_pairs(items_df), "item_a", "item_b", "shared") == [
        (5, 77, 2)
    ]


def test_items_in_two_large_baskets_use_basket_pairs_to_limit_join_size(
    frame, monkeypatch
):
    # Each row and column of a 100x100 grid is a basket. Only items -1 and 7 share two baskets.
    grid = [
        (basket, item)
        for item in range(10_000)
        for basket in (item // 100, 100 + item % 100)
    ]
    join_row_counts = []

    def spy_spread_join(*args):
        joined_df = spread_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr("stallwise.operators.pairs.spread_join", spy_spread_join)
    pairs_df = find_repeated_pairs(
        frame([*grid, (0, -1), (107, -1)], "basket int, item int")
    )
    assert values(pairs_df, "item_a", "item_b", "shared") == [(-1, 7, 2)]
    assert sum(join_row_counts) < 2.1 * len(grid)


def test_period_index_matches_brute_force_range_join(frame, rng):
    def random_timestamp() -> datetime:
        max_offset = 10 ** rng.randrange(1, 17)
        return datetime(1970, 1, 1) + rng.randrange(-max_offset, max_offset) * TICK

    periods = [(i, i % 2, random_timestamp(), random_timestamp()) for i in range(40)]
    bounds = [bound for period in periods for bound in period[2:]]
    events = [
        (rng.randrange(2), bound + shift * TICK)
        for bound in bounds
        for shift in (-1, 0, 1)
    ]
    expected = [
        (period_id, event_time)
        for key, event_time in events
        for period_id, period_key, start, end in periods
        if key == period_key and start <= event_time < end
    ]
    schema = "number int, key int, start timestamp_ntz, end timestamp_ntz"
    cells_df = split_into_cells(
        frame([*periods, (99, 0, None, bounds[0])], schema), "start", "end"
    )
    matched_df = PeriodIndex(cells_df, "key").match(
        frame(events, "key int, time timestamp_ntz"), "time"
    )
    assert values(matched_df, "number", "time") == sorted(expected)


def test_spans_can_be_merged_incrementally(frame, rng):
    gap = timedelta(minutes=30)
    times = [datetime(1969, 12, 30) + rng.randrange(400) * gap / 2 for _ in range(200)]
    times = [time + rng.randrange(2) * TICK for time in times]
    sessions = []
    for time in sorted(times):
        if not sessions or time - sessions[-1][-1] > gap:
            sessions.append([])
        sessions[-1].append(time)

    def merge(spans_df):
        return merge_spans(spans_df, "key", "first", "last", "count", gap)

    schema = "key int, first timestamp_ntz, last timestamp_ntz, count bigint"
    even_df, odd_df = (
        merge(frame([(0, t, t, 1) for t in times[i::2]], schema)) for i in (0, 1)
    )
    expected = [(session[0], session[-1], len(session)) for session in sessions]
    assert values(merge(even_df.union(odd_df)), "first", "last", "count") == expected
