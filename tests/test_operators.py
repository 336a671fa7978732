"""Test the generic operators against brute-force reference implementations on data that includes a hot key."""

import itertools
import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, when

from tests.support import frame, collect_rows, settings, sorted_rows
from tillhouse.errors import DataQualityError
from tillhouse.operators import dedup, ordered, outliers, profile
from tillhouse.operators.baskets import BLOCK_CELLS, Baskets
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.quantiles import rank_values, compute_order_statistics
from tillhouse.operators.similarity import find_pairs_within_one_edit


def brute_force_bounds(amounts):
    values = sorted(Fraction(repr(amount)) for amount in amounts)

    def compute_quantile(probability):
        index, weight = divmod(probability * (len(values) - 1), 1)
        return values[index] + weight * (
            values[min(index + 1, len(values) - 1)] - values[index]
        )

    q1 = compute_quantile(Fraction(1, 4))
    q3 = compute_quantile(Fraction(3, 4))
    return tuple(
        float(stat) for stat in (q1, q3, q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
    )


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def group_by_label(node_labels):
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcast, how):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 50)
    facts_df = spark.range(6000).withColumn("key", join_key)
    lookup_df = frame(
        spark,
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (99, "e")],
        "key bigint, label string",
    )
    salted_df = lookup_join(facts_df, lookup_df, ["key"], how, spread_by="id")
    assert sorted_rows(salted_df) == sorted_rows(facts_df.join(lookup_df, "key", how))


def test_lookup_join_rejects_join_types_that_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full", spread_by="id")


@pytest.mark.parametrize("size", [0, 40, 6000])
@pytest.mark.parametrize("partition_by", [[], ["group"]])
def test_ordered_window_matches_brute_force(spark, size, partition_by):
    rng = random.Random(size)
    groups = ["hot"] * 30 + [None] * 20 + [f'"{index}\U0001f4a1' for index in range(40)]
    rows = [
        (rng.choice(groups), rng.randrange(4) / 3, index, rng.randrange(-5, 50))
        for index in range(size)
    ]
    result_df = ordered.ordered_window(
        frame(spark, rows, "group string, day double, id bigint, value bigint"),
        partition_by=partition_by,
        order_by=["day", -col("id")],
        place=ordered.row_number(),
        so_far=ordered.running_sum(col("value")),
        whole=ordered.group_sum(col("value")),
        day_before=ordered.monotonic_lag(col("day")),
    )

    partitions = defaultdict(list)
    for group, day, index, value in sorted(rows, key=lambda row: (row[1], -row[2])):
        partitions[group if partition_by else None].append((index, day, value))
    expected = []
    for ids, days, values in (zip(*partition) for partition in partitions.values()):
        totals = itertools.repeat(sum(values))
        expected += zip(
            ids, itertools.count(1), itertools.accumulate(values), totals, (None, *days)
        )
    assert sorted_rows(
        result_df, "id", "place", "so_far", "whole", "day_before"
    ) == sorted(expected)


def test_top_breaks_ties_by_secondary_sort_keys(spark):
    scores_df = frame(
        spark, [(3, 5), (1, 5), (2, 5), (4, 9)], "id bigint, score bigint"
    )
    assert collect_rows(ordered.top(scores_df, [-col("score"), "id"], 3)) == [
        (1, 4, 9),
        (2, 1, 5),
        (3, 2, 5),
    ]
    with pytest.raises(ValueError, match="at least 1"):
        ordered.top(scores_df, ["id"], 0)


def test_sequential_dedup_ignores_rows_dropped_by_earlier_keys(spark):
    df = frame(
        spark,
        [(1, 1, "a"), (2, 1, "b"), (3, 2, "b"), (4, 3, "a")],
        "seq bigint, id bigint, email string",
    )
    assert sorted_rows(
        dedup.keep_first_sequentially(df, ["id", "email"], "seq"), "seq"
    ) == [(1,), (3,)]


def test_keep_first_sorted_returns_first_rows_in_key_order(spark):
    df = spark.range(9000).select(
        when(col("id") % 3 == 0, 500).otherwise(-col("id") % 2000).alias("key"), "id"
    )
    first_id_by_key = {}
    for key, row_id in collect_rows(df):
        first_id_by_key.setdefault(key, row_id)
    assert collect_rows(dedup.keep_first_sorted(df, "key", "id")) == sorted(
        first_id_by_key.items()
    )


def test_profile_treats_null_and_nan_as_equal_missing_values(spark):
    df = frame(
        spark,
        [(1, None), (1, float("nan")), (1, None), (2, 5.0)],
        "id bigint, amount double",
    )
    for key in (None, "id"):
        report = profile.profile_table(df, key).first()
        assert report[:4] == (4, 2, 2, 3)
        assert list(map(tuple, report.columns)) == [
            ("id", "bigint", 0),
            ("amount", "double", 3),
        ]


def test_observed_profile_and_unique_key_check_detect_duplicates(spark):
    df = frame(spark, [(1, None), (1, "b")], "id bigint, name string")
    for input_df, n_dupes in ((df, 0), (df.union(df), 2)):
        observation = Observation()
        profile.observe_profile(input_df, input_df.columns, observation).write.format(
            "noop"
        ).mode("overwrite").save()
        observed = profile.get_observed_profile(input_df, observation)
        assert (
            observed == profile.profile_table(input_df).first().asDict(True)
            and observed["duplicates"] == n_dupes
        )
    with pytest.raises(DataQualityError, match="2 rows with id 1"):
        profile.require_unique_key(df, "id", "people")


@pytest.fixture(scope="module")
def amounts_by_group():
    rng = random.Random(3)
    groups = {
        f"size {size}": [rng.randrange(1, 10**5) / 100 for _ in range(size)]
        for size in range(1, 10)
    }
    return groups | {
        "hot": [round(rng.lognormvariate(5, 1.5), 2) + 1 for _ in range(4000)],
        "constant": [9.99] * 20 + [9.98, 10.0],
        "on the bound": [0.1, 0.1, 0.2, 0.3, 0.9],
        "both ends": [
            0.01,
            60.0,
            *(100 + step / 10 for step in range(30)),
            112.0,
            9000.0,
        ],
    }


def create_grouped_df(spark, amounts_by_group):
    rows = [
        (group, round(amount, 2))
        for group, amounts in amounts_by_group.items()
        for amount in amounts
    ]
    return frame(spark, [*rows, ("hot", None)], "group string, amount double")


@pytest.mark.parametrize("slice_rows", [100, 100_000])
def test_exact_bounds_match_brute_force(
    spark, amounts_by_group, monkeypatch, slice_rows
):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", slice_rows)
    bounds_df = outliers.exact_bounds(
        rank_values(create_grouped_df(spark, amounts_by_group), "amount", ["group"]),
        ["group"],
    )
    expected = [
        (
            group,
            len(amounts),
            *brute_force_bounds(round(amount, 2) for amount in amounts),
        )
        for group, amounts in amounts_by_group.items()
    ]
    assert sorted_rows(bounds_df) == sorted(expected)


@pytest.mark.parametrize(
    "group", ["size 1", "size 2", "size 4", "size 7", "hot", "constant", "on the bound"]
)
def test_overall_bounds_match_brute_force(spark, amounts_by_group, group):
    amounts = amounts_by_group[group]
    bounds = outliers.overall_bounds(
        create_grouped_df(spark, {group: amounts}), "amount"
    )
    assert bounds == (
        len(amounts),
        *brute_force_bounds(round(amount, 2) for amount in amounts),
    )


def test_order_statistics_are_exact_for_nearly_equal_and_extreme_values(spark):
    rng = random.Random(8)
    values = [1 + rng.randrange(10**6) * 2**-52 for _ in range(2000)] + [
        1.001,
        1.0,
    ] * 500
    values += [0.0, -0.0, 5e-324, -5e-324, -3.0, -3.0000001, 1.7e308, -1.7e308]
    ranks = [0, 1, 2, 3, 4, 6, 7, 600, 1500, 3006, 3007]
    df = frame(
        spark,
        [(value,) for value in (*values, None, float("nan"), float("inf"))],
        "value double",
    )
    assert compute_order_statistics(df, "value", lambda _: ranks) == (
        3008,
        [sorted(values)[rank] for rank in ranks],
    )


def test_exact_bounds_handle_amounts_below_decimal_precision(spark):
    tiny_amounts_df = frame(spark, [(1e-30,)] * 3, "amount double")
    assert tuple(
        outliers.exact_bounds(rank_values(tiny_amounts_df, "amount")).first()
    ) == (3, *[1e-30] * 4)


def test_iqr_multiplier_is_configurable(spark):
    df = frame(spark, [(0.1,), (0.2,), (0.3,), (0.4,), (0.5,)], "amount double")
    exact_df = outliers.exact_bounds(rank_values(df, "amount"), factor=1.5)
    approx_df = outliers.with_approximate_bounds(
        df.agg(*outliers.approximate_quartile_aggregates("amount")), factor=1.5
    )
    assert (
        collect_rows(exact_df) == collect_rows(approx_df) == [(5, 0.2, 0.4, -0.1, 0.7)]
    )


def test_outlier_removal_iterates_until_convergence(spark, amounts_by_group):
    expected = []
    for group, amounts in amounts_by_group.items():
        inliers = [round(amount, 2) for amount in amounts]
        for iterations in itertools.count():
            lower, upper = brute_force_bounds(inliers)[2:]
            if all(lower <= amount <= upper for amount in inliers):
                expected.append(
                    (group, len(amounts), len(inliers), iterations, lower, upper)
                )
                break
            inliers = [amount for amount in inliers if lower <= amount <= upper]
    result_df = outliers.remove_outliers_iteratively(
        create_grouped_df(spark, amounts_by_group), "amount", ["group"]
    )
    assert sorted_rows(result_df.drop("kept_total")) == sorted(expected)
    assert max(row[3] for row in expected) >= 3


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_connected_components_labels_long_chain_star_and_small_cliques(
    spark, broadcast_limit
):
    chain = random.Random(4).sample(range(-500, 500), 300)
    components = [chain, [2**62, *range(1000, 1200)], [2000, 2001], [3000, 3001, 3002]]
    edges = [
        *itertools.pairwise(chain),
        *((2**62, leaf) for leaf in components[1]),
        (2000, 2001),
        (2001, 2000),
        (9, 9),
    ]
    edges += itertools.combinations(components[3], 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        labels = collect_rows(
            connected_components(frame(spark, edges, "a bigint, b bigint"))
        )
    assert len(labels) == sum(map(len, components))
    assert group_by_label(labels) == sorted(map(sorted, components))


def test_pairs_within_one_edit_match_brute_force(spark):
    rng = random.Random(5)
    base = "".join(rng.choices("abc", k=4000))
    texts = [
        "".join(rng.choices("ab\U0001f4a1", k=rng.randrange(8))) for _ in range(300)
    ]
    texts += [
        base,
        base[1:],
        base + "x",
        base[:1234] + "x" + base[1235:],
        base[:50] + "xy" + base[52:],
    ]
    pairs_df = find_pairs_within_one_edit(
        frame(spark, list(enumerate(texts)), "key bigint, word string"), "key", "word"
    )
    expected = [
        (i, j, a, b)
        for (i, a), (j, b) in itertools.combinations(enumerate(texts), 2)
        if is_one_edit_apart(a, b)
    ]
    assert sorted_rows(pairs_df) == expected


@pytest.mark.parametrize("block_cells", [25, BLOCK_CELLS])
def test_basket_cooccurrences_and_scores_are_independent_of_block_size(
    spark, block_cells
):
    rng = random.Random(6)
    rows = [
        (rng.randrange(-40, 120), f"item {int(rng.triangular(0, 12, 0))}")
        for _ in range(500)
    ]
    rows += [(2**60, f"item {index}") for index in range(12)]
    baskets = Baskets.of(
        frame(spark, rows, "client bigint, product string"), "client", "product"
    )
    baskets = replace(baskets, n_buckets=3)
    item_ids = dict(collect_rows(baskets.catalogue, "item", "item_no"))
    client_items = defaultdict(set)
    for client, item in rows:
        client_items[client].add(item_ids[item])

    pair_counts = Counter(
        pair
        for items in client_items.values()
        for pair in itertools.combinations(sorted(items), 2)
    )
    assert sorted_rows(baskets.common_owners(block_cells)) == sorted(
        (*pair, n) for pair, n in pair_counts.items()
    )

    weights = {
        pair: float(rng.randrange(4))
        for pair in rng.sample(list(itertools.permutations(range(12), 2)), 40)
    }
    edges_df = frame(
        spark,
        [(*pair, weight) for pair, weight in weights.items()],
        "source int, target int, weight double",
    )
    recommendations = defaultdict(list)
    for client, item, score in collect_rows(
        baskets.best_unowned(edges_df, 3, block_cells)
    ):
        recommendations[client].append((-score, item))
    for client, items in client_items.items():
        expected = [
            (-sum(weights.get((source, item), 0) for source in items), item)
            for item in set(range(12)) - items
        ]
        assert sorted(recommendations[client])[:3] == sorted(expected)[:3]
