"""Test Order MinHash clustering against brute-force pairwise edit distances."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit

from breachlens.llm import near_duplicates, queries
from breachlens.llm.order_minhash import OrderMinHash, banded_distance
from breachlens.llm.words import Words
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    text,
)
from tests.support import read_rows


def edit_distance(a, b) -> int:
    columns = row = np.arange(len(b) + 1)
    for i, value in enumerate(a):
        min_costs = np.minimum(row[1:] + 1, row[:-1] + (np.array(b) != value))
        row = np.minimum.accumulate(np.r_[i + 1, min_costs] - columns) + columns
    return row[-1]


def cluster_brute_force(texts: dict[int, str]) -> dict[int, int]:
    words = {
        i: re.findall(r"[^\W_]+", content.casefold()) for i, content in texts.items()
    }
    shingles = {
        i: [
            hash(tuple(doc_words[pos : pos + 5]) or texts[i])
            for pos in range(max(1, len(doc_words) - 4))
        ]
        for i, doc_words in words.items()
    }
    counts = {i: Counter(doc_shingles) for i, doc_shingles in shingles.items()}
    cluster_ids = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        max_length = max(len(shingles[a]), len(shingles[b]))
        if (
            cluster_ids[a] != cluster_ids[b]
            and 5 * (counts[a] & counts[b]).total() >= 4 * max_length
        ):
            if 5 * edit_distance(shingles[a], shingles[b]) <= max_length:
                low, high = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = {
                    i: low if cluster_id == high else cluster_id
                    for i, cluster_id in cluster_ids.items()
                }
    return cluster_ids


def replace_words(words: list[str], positions: list[int]) -> str:
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


def compute_band_match_rate(a: str, b: str, minhash: OrderMinHash) -> float:
    words = Words([a, b])
    band_keys = [minhash.sketch(minhash.shingles(words.of_text(i))) for i in (0, 1)]
    return np.mean(band_keys[0] == band_keys[1])


@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(0, 25))
@settings(deadline=None, max_examples=500, derandomize=True)
def test_banded_distance_is_exact_within_limit(a, b, limit):
    actual = banded_distance(np.array(a, int), np.array(b, int), limit)
    assert min(actual, limit + 1) == min(edit_distance(a, b), limit + 1)


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(bands=1000)
    first = text(1, 300)
    second = text(2, 300)
    assert (
        compute_band_match_rate(
            f"{first} {second}", f"{first.upper()}, {second}!", minhash
        )
        == 1
    )
    # Swapping the halves preserves the order of three shingles only if all are in the same half.
    assert (
        0.2
        < compute_band_match_rate(f"{first} {second}", f"{second} {first}", minhash)
        < 0.3
    )
    assert compute_band_match_rate(first, f"{first} {first}", minhash) < 0.17


def test_long_texts_are_aligned_in_widening_bands():
    minhash = OrderMinHash()
    shingles = np.arange(10_000)
    assert minhash.are_similar(shingles, np.delete(shingles, np.arange(0, 10_000, 5)))
    assert not minhash.are_similar(shingles, np.roll(shingles, 1001))


def test_clusters_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_WORDS", 2_000)
    rng = random.Random(0)
    base = generate_words(1, 104)
    chain_base = generate_words(2, 104)
    variants = [
        replace_words(base, rng.sample(range(4, 100, 5), rng.randint(3, 8)))
        for _ in range(120)
    ]
    chain = [
        replace_words(chain_base, list(range(4, 4 + 20 * step, 5))) for step in range(6)
    ]
    shared_prefix_texts = [f"{text(3, 70)} {text(10 + n, 30)}" for n in range(40)]
    swapped = [f"{text(4, 60)} {text(5, 60)}", f"{text(5, 60)} {text(4, 60)}"]
    texts = dict(
        enumerate(variants + chain + shared_prefix_texts + swapped + [text(6, 50)] * 30)
    )
    expected = cluster_brute_force(texts)
    sizes = Counter(expected.values())
    actual = (
        near_duplicates.cluster_near_duplicates(
            create_documents_df(spark, texts.items())
        )
        .drop("document")
        .collect()
    )
    assert sorted(actual) == [
        (i, cluster_id, sizes[cluster_id], i == cluster_id)
        for i, cluster_id in expected.items()
    ]
    assert 10 <= len({expected[i] for i in range(120)}) < 110 and sizes[120] == len(
        chain
    )


def test_bucket_collisions_do_not_lose_matches(spark, monkeypatch):
    def sketch_into_single_bucket(*args):
        return original_sketches(*args).withColumn("keys", array(lit(0)))

    original_sketches = near_duplicates._sketches
    rng = random.Random(1)
    monkeypatch.setattr(near_duplicates, "_sketches", sketch_into_single_bucket)
    bases = [
        generate_words(0, 30) * 2 + generate_words(seed, 44) for seed in range(1, 21)
    ] * 5
    texts = {
        n: replace_words(base, rng.sample(range(104), 3))
        for n, base in enumerate(bases)
    }
    actual = near_duplicates.cluster_near_duplicates(
        create_documents_df(spark, texts.items())
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == cluster_brute_force(texts)
    assert 20 < sum(row.keep for row in actual) < 95


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = text(1, 30_000)
    extra_rows = [
        (50, f"{long_text} and more"),
        (None, "ONE, ID"),
        (51, "?!"),
        (52, "?!"),
        (53, "..."),
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(
        create_documents_df(spark, make_edge_case_rows() + extra_rows)
    )
    expected = {*make_edge_case_rows(), (51, "?!"), (53, "...")} - {(4, "")}
    assert Counter(deduplicated_df.collect()) == Counter(
        create_documents_df(spark, expected).collect()
    )


def test_deduplication_handles_empty_table(spark):
    assert near_duplicates.drop_near_duplicates(
        create_documents_df(spark, [])
    ).isEmpty()


def test_query_matches_brute_force(spark, small):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small, "documents")}
    actual = queries.near_duplicate_clusters(spark, small).collect()
    assert {row.doc_id: row.class_id for row in actual} == cluster_brute_force(texts)
