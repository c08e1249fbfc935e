"""Test SimHash against a Python reference, and block table search against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, zip_longest

import pytest
import regex
import xxhash

from breachlens.llm import simhash
from tests.llm.corpora import create_documents_df, make_edge_case_rows, text
from tests.support import create_df, get_physical_plan

FINGERPRINT_SCHEMA = {"doc_id": "bigint", "fingerprint": "bigint"}


def to_signed_int64(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def compute_reference_fingerprint(content: str | None) -> int:
    lowered = (content or "").lower()
    words = [word.encode() for word in regex.findall(r"[\p{L}\p{N}\p{M}]+", lowered)]
    votes = [0] * 64
    for (word, next_word), count in Counter(
        zip_longest(words, words[1:], fillvalue=b"")
    ).items():
        term_hash = xxhash.xxh64_intdigest(word, 42)
        term_hash = (
            xxhash.xxh64_intdigest(next_word, term_hash) if next_word else term_hash
        )
        weight = count * min(len(word + next_word), simhash.MAX_TERM_WEIGHT)
        votes = [
            vote + (weight if term_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def generate_clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(0)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = (rng.sample(range(64), rng.randint(0, 4)) for _ in range(count))
    return [
        to_signed_int64(rng.choice(centres) ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_fingerprints_match_reference(spark, built_ins_only, rows):
    expected = Counter(
        (doc_id, compute_reference_fingerprint(content))
        for doc_id, content in set(rows)
    )
    assert (
        Counter(simhash.fingerprints(create_documents_df(spark, rows)).collect())
        == expected
    )


def test_heavily_duplicated_row_does_not_overflow_vote_counts(spark):
    content = "incomprehensible " * 1000
    duplicates_df = spark.range(70_000).selectExpr(
        "bigint(NULL) AS doc_id", f"'{content}' AS text"
    )
    assert simhash.fingerprints(duplicates_df).collect() == [
        (None, compute_reference_fingerprint(content))
    ]


def test_hamming_distance_increases_with_edit_size(spark):
    texts = [
        text(1, 900),
        f"{text(1, 899)} new",
        f"{text(1, 600)} {text(2, 300)}",
        text(3, 900),
    ]
    fingerprints = dict(
        simhash.fingerprints(create_documents_df(spark, enumerate(texts))).collect()
    )
    small_edit, large_edit, unrelated = (
        hamming_distance(fingerprints[0], fingerprints[doc_id]) for doc_id in (1, 2, 3)
    )
    assert small_edit <= 3 < large_edit < unrelated


@pytest.mark.parametrize(("radius", "max_bucket"), [(0, 1024), (4, 1024), (3, 15)])
def test_block_tables_find_all_pairs_within_radius(
    spark, built_ins_only, monkeypatch, radius, max_bucket
):
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    fingerprints = generate_clustered_fingerprints(300)
    pairs = (
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
    )
    near_pairs_df = simhash.find_near_pairs(
        create_df(spark, FINGERPRINT_SCHEMA, enumerate([*fingerprints, None])), radius
    )
    assert sorted(near_pairs_df.collect()) == [
        pair for pair in pairs if pair[2] <= radius
    ]


@pytest.mark.parametrize("count", [200, 0])
def test_neighbor_count_includes_duplicates(spark, as_if_large, count):
    fingerprints = generate_clustered_fingerprints(count)
    counts_df = simhash.with_neighbor_count(
        create_df(spark, FINGERPRINT_SCHEMA, enumerate(fingerprints)), "doc_id"
    )
    expected = [
        sum(hamming_distance(a, b) <= 3 for b in fingerprints) - 1 for a in fingerprints
    ]
    assert [row.n_near for row in sorted(counts_df.collect())] == expected


def test_neighbor_search_does_not_broadcast_block_tables(spark):
    fingerprints_df = create_df(
        spark, FINGERPRINT_SCHEMA, enumerate(generate_clustered_fingerprints(50))
    )
    counts_df = simhash.with_neighbor_count(fingerprints_df, "doc_id")
    assert len(counts_df.collect()) == 50
    assert "BroadcastExchange" not in get_physical_plan(counts_df)
