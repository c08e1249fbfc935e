"""Test table operators against brute-force results, with low thresholds to cover every path."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from hashlib import md5
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from breachlens.operators import skew, splitting
from breachlens.operators.broadcasts import MAX_BROADCAST_ROWS, broadcast_if_small
from breachlens.operators.components import (
    connected_components,
    build_proximity_edges,
    merge_local_components,
)
from breachlens.operators.constraints import count_violations
from breachlens.operators.merging import apply_upserts, upsert_rows
from breachlens.operators.ordering import (
    with_group_position_by_block,
    with_group_position,
)
from breachlens.operators.quantiles import (
    interpolated,
    compute_percentile_bounds,
    rounded,
)
from breachlens.operators.series import fill_missing_months
from breachlens.operators.skew import Salting
from breachlens.operators.splitting import (
    allocate_test_counts,
    assign_stratified_folds,
    stratified_split,
)
from breachlens.operators.typos import build_typo_edges
from breachlens.tables import Table
from tests import brute_force
from tests.support import assert_rows_equal, create_df, to_sorted_tuples

EDGE_SCHEMA = {"a": "string", "b": "string"}


def test_upsert_keeps_latest_values_and_first_timestamp(spark):
    table = Table(
        "test.pairs", {"k": "string", "v": "int", "at": "int"}, key=("k",), stamp="at"
    )
    target_df = create_df(spark, table.columns, [("a", 1, 0), ("b", 2, 0), ("c", 3, 0)])
    updates = [
        ("b", None, 5, 1),
        ("c", 5, 6, 3),
        ("c", 4, 5, 2),
        ("d", 6, 9, 4),
        ("d", 7, 8, 5),
    ]
    batch_df = create_df(spark, {**table.columns, "line": "int"}, updates)
    expected = [("a", 1, 0), ("b", None, 0), ("c", 5, 0), ("d", 7, 9)]
    for _ in range(2):
        target_df = apply_upserts(
            target_df, upsert_rows(target_df, batch_df, table, ["line"]), table.key
        )
        assert_rows_equal(target_df, expected)


def test_duplicate_check_counts_distinct_keys_and_ignores_partially_null_keys(spark):
    rows = [(1, 1)] * 3 + [(2, 1)] * 2 + [(3, 1), (4, None), (4, None)]
    df = create_df(spark, {"x": "int", "y": "int"}, rows)
    expected = [("null_x", 0, True), ("null_y", 2, False), ("duplicate_key", 2, False)]
    assert_rows_equal(count_violations(df, ["x", "y"], ["x", "y"]), expected)


@pytest.mark.parametrize("block_size", [None, 1, 7, 10_000])
def test_group_positions_are_continuous_across_blocks(spark, as_if_large, block_size):
    rng = random.Random(3)
    rows = [(rng.choice("aaaaaabbc"), at) for at in rng.sample(range(-300, 300), 200)]
    rows.append(("single", 0))
    expected = []
    for group, members in itertools.groupby(sorted(rows), lambda row: row[0]):
        padded = [None, *(at for _, at in members), None]
        size = len(padded) - 2
        for n in range(1, size + 1):
            expected.append((group, padded[n], n, size, padded[n - 1], padded[n + 1]))
    df = create_df(spark, {"group": "string", "at": "int"}, rows)
    if block_size:
        block = floor(col("at") / block_size)
        result = with_group_position_by_block(df, ["group"], ["at"], ["at"], block)
    else:
        result = with_group_position(df, ["group"], ["at"], ["at"])
    columns = ["group", "at", "position", "group_size", "previous.at", "next.at"]
    assert_rows_equal(result.select(*columns).toDF(*"abcdef"), expected)


def test_percentiles_are_exact_over_full_int64_range(spark, as_if_large):
    rng = random.Random(4)
    boundaries = [
        sign * 2**bits + step
        for bits in range(63)
        for step in (-1, 0, 1)
        for sign in (1, -1)
    ]
    groups = {
        "one": [5],
        "half below zero": [-3, -2],
        "extremes": [-(2**63), 2**63 - 1, 2**63 - 1, 2**63 - 2],
        "edges": boundaries,
        "crowded": [500] * 900 + [int(rng.lognormvariate(8, 4)) for _ in range(1800)],
        **{f"few {size}": rng.sample(boundaries, size) for size in range(2, 30)},
    }
    percents = [0, 1, 25, 50, 99, 100]
    rows = [
        (name, value) for name, members in groups.items() for value in [*members, None]
    ]
    df = create_df(
        spark, {"group": "string", "value": "bigint"}, [*rows, ("unknown", None)]
    )

    def exact_percentile(values: list[int], percent: int) -> Fraction:
        position = Fraction(percent * (len(values) - 1), 100)
        sorted_values = sorted(values)
        low = sorted_values[math.floor(position)]
        high = sorted_values[math.ceil(position)]
        return low + (high - low) * (position % 1)

    def round_half_away_from_zero(value: Fraction) -> int:
        return int(value + Fraction(1, 2) * (1 if value > 0 else -1))

    bounds_df = compute_percentile_bounds(df, ["group"], "value", percents)
    for finalize, convert in (
        (interpolated, float),
        (rounded, round_half_away_from_zero),
    ):
        assert_rows_equal(
            bounds_df.select(
                "group", "value_count", *(finalize(col(f"p{p}")) for p in percents)
            ),
            [
                (g, len(m), *(convert(exact_percentile(m, p)) for p in percents))
                for g, m in groups.items()
            ]
            + [("unknown", 0, *[None] * len(percents))],
        )


def test_broadcasts_only_within_row_limit(spark):
    at_limit_df = spark.range(MAX_BROADCAST_ROWS)
    over_limit_df = spark.range(MAX_BROADCAST_ROWS + 1)
    assert broadcast_if_small(over_limit_df) is over_limit_df
    assert broadcast_if_small(at_limit_df) is not at_limit_df


def test_strings_too_large_to_broadcast_are_not_collected(spark, monkeypatch):
    short_df, long_df = (
        spark.range(40).selectExpr(f"repeat(id, {n}) AS text") for n in (2, 2**20)
    )
    collected, to_arrow = [], type(short_df).toArrow

    def to_arrow_spy(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(short_df), "toArrow", to_arrow_spy)
    assert sorted(broadcast_if_small(short_df).collect()) == sorted(short_df.collect())
    assert broadcast_if_small(long_df) is long_df
    assert max(table.nbytes for table in collected) < 1000


def test_salting_splits_only_hot_keys(spark):
    df = spark.range(300_000).selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS key")
    bucket_counts_df = df.groupBy(
        "key", Salting.measure(df, ["key"]).salt("id")
    ).count()
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 300_000 / 8
    assert bucket_counts_df.filter("key >= 0").count() == 500
    assert not Salting.measure(df, ["id"]).crowded


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    df = spark.range(3000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 1, id % 40), 7) AS key"
    )
    lookup_df = spark.range(30).selectExpr("id AS key", "id * id AS square")
    joined_df = Salting.measure(df, ["key"]).join(df, lookup_df, "id", how)
    assert_rows_equal(joined_df, df.join(lookup_df, "key", how))


@settings(database=None)
@given(
    st.integers(0, 10**12),
    st.integers(0, 10**12),
    st.sampled_from([0.1, 0.25, 0.3, 0.9]),
)
def test_allocation_sums_to_test_size_and_is_proportional(
    negatives, positives, test_fraction
):
    total = negatives + positives
    test_counts = allocate_test_counts({0: negatives, 1: positives}, test_fraction)
    test_size = math.ceil(total * Fraction(str(test_fraction)))
    assert sum(test_counts.values()) == test_size
    assert abs(test_counts[1] * total - test_size * positives) <= total / 2


def test_allocation_breaks_ties_by_lower_label():
    assert allocate_test_counts({0: 2, 1: 2}, 0.25) == {0: 1, 1: 0}
    assert allocate_test_counts({0: 12, 1: 4}, 0.25) == {0: 3, 1: 1}


@pytest.mark.parametrize("reach", [splitting.BAND_REACH, 0.001])
@pytest.mark.parametrize(
    ("size", "share", "seed"), [(1, 0.25, 42), (5, 0.9, 1), (900, 0.1, 7)]
)
def test_split_and_folds_follow_seeded_hash_order(
    spark, as_if_large, monkeypatch, reach, size, share, seed
):
    monkeypatch.setattr(splitting, "BAND_REACH", reach)
    rows = [(f"é{number}", int(number % 7 == 3)) for number in range(size)]
    test_counts = allocate_test_counts(Counter(label for _, label in rows), share)
    seen, expected = Counter(), []
    for row_id, label in sorted(
        rows, key=lambda row: md5(f"{seed}:{row[0]}".encode()).digest()
    ):
        split = "test" if seen[label] < test_counts[label] else "train"
        expected.append((row_id, split, seen[label] % 3))
        seen[label] += 1
    df = create_df(spark, {"id": "string", "label": "int"}, rows).repartition(5)
    result = assign_stratified_folds(
        stratified_split(df, "id", share, seed), "id", 3, seed
    )
    assert_rows_equal(result.select("id", "split_name", "fold"), expected)


def test_split_rejects_out_of_range_test_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        stratified_split(spark.range(1), "id", test_share=25)


def test_fills_missing_months_for_every_group(spark):
    schema = {"period_start": "date", "group": "string", "count": "bigint"}
    df = create_df(
        spark, schema, [(date(2024, 1, 1), "a", 4), (date(1970, 1, 1), "b", 9)]
    )
    months = [date(2023, 12, 1), date(2024, 1, 1)]
    expected = [
        ("a", months[0], 0),
        ("a", months[1], 4),
        ("b", months[0], 0),
        ("b", months[1], 0),
    ]
    assert_rows_equal(
        fill_missing_months(df, date(2024, 1, 31), history=1, group=["group"]), expected
    )


@pytest.mark.parametrize("shape", ["chain", "star", "sparse", "dense"])
def test_connected_components_merge_across_small_chunks(spark, as_if_large, shape):
    rng = random.Random(5)
    pairs = {
        "chain": [(n, n + 1) for n in range(3000) if n != 1000],
        "star": [(1500, n) for n in range(3000)]
        + [(n, n + 1) for n in range(4000, 4100, 2)],
        "sparse": [(rng.randrange(4000), rng.randrange(4000)) for _ in range(2300)],
        "dense": [(rng.randrange(300), rng.randrange(300)) for _ in range(3000)],
    }[shape]
    edges = [(f"{a:05}", f"{b:05}") for a, b in pairs]
    nodes_by_component = defaultdict(list)
    result = connected_components(
        create_df(spark, EDGE_SCHEMA, edges).repartition(6), links_per_chunk=250
    )
    for node, component in to_sorted_tuples(result):
        nodes_by_component[component].append(node)
    expected = brute_force.find_connected_components(itertools.chain(*edges), edges)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))


def test_local_merge_is_independent_of_edge_order_on_task_retry(spark):
    rng = random.Random(9)
    edges = [
        (str(rng.randrange(30_000)), str(rng.randrange(30_000))) for _ in range(25_000)
    ]
    attempts = (
        create_df(spark, EDGE_SCHEMA, rows).coalesce(1) for rows in (edges, edges[::-1])
    )
    assert_rows_equal(
        *(
            merge_local_components(attempt, seed=0, links_per_chunk=100)
            for attempt in attempts
        )
    )


def test_proximity_edges_yield_same_components_as_brute_force(spark, as_if_large):
    rng = random.Random(6)
    rows = [
        (f"n{n}", rng.choice("ab"), rng.choice([0, rng.randrange(900)]))
        for n in range(500)
    ]
    df = create_df(spark, {"id": "string", "group": "string", "at": "int"}, rows)
    edges = to_sorted_tuples(
        build_proximity_edges(df, "id", ["group"], col("at"), reach=7)
    )
    pairs = itertools.combinations(rows, 2)
    reference_edges = [
        (a[0], b[0]) for a, b in pairs if a[1] == b[1] and abs(a[2] - b[2]) <= 7
    ]
    nodes = [row[0] for row in rows]
    assert len(edges) < 2 * len(rows)
    assert set(brute_force.find_connected_components(nodes, edges)) == set(
        brute_force.find_connected_components(nodes, reference_edges)
    )


def test_typo_edges_link_million_character_near_duplicates(spark):
    repeated = "a" * 1_000_000
    mixed = "".join(random.Random(7).choices("abc", k=1_000_000))
    words = [repeated, repeated[1:], mixed, f"{mixed[:500_000]}x{mixed[500_001:]}"]
    edges = to_sorted_tuples(
        build_typo_edges(create_df(spark, {"word": "string"}, zip(words)), "word")
    )
    assert sorted(sorted(map(words.index, edge)) for edge in edges) == [[0, 1], [2, 3]]


def test_salt_bucket_count_scales_with_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_PART_ROWS", 2)
    df = spark.range(2_000_000).selectExpr("id", "if(id < 500, -1, id) AS key")
    with mock.patch.object(type(spark.conf), "get", return_value="20000"):
        salting = Salting.measure(df, ["key"])
    assert list(salting.crowded.values()) in ([10], [11])


def test_typo_edges_yield_same_components_as_brute_force(spark, as_if_large):
    rng = random.Random(7)
    long_word = "".join(rng.choices("abcdefgh", k=3000))
    words = {
        "".join(rng.choices("abcé\U0001d400", k=rng.randint(4, 6))) for _ in range(500)
    }
    words |= {
        long_word,
        long_word[:-1],
        f"{long_word[:2500]}x{long_word[2501:]}",
        f"xx{long_word}",
    }
    edges = to_sorted_tuples(
        build_typo_edges(create_df(spark, {"word": "string"}, zip(words)), "word")
    )
    pairs = itertools.combinations(words, 2)
    reference_edges = [pair for pair in pairs if brute_force.is_one_edit_apart(*pair)]
    assert all(brute_force.is_one_edit_apart(*edge) for edge in edges)
    assert set(brute_force.find_connected_components(words, edges)) == set(
        brute_force.find_connected_components(words, reference_edges)
    )
