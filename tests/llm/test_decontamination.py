"""Test decontamination and greedy string tiling against a brute-force longest-match search."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from breachlens.llm import queries
from breachlens.llm.decontamination import (
    TilingConfig,
    flag_contamination,
    drop_contaminated,
    find_matches,
)
from breachlens.llm.tiling import SeedIndex, greedy_tiles
from breachlens.llm.words import Words, mix64
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    text,
)
from tests.support import create_df, read_rows

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}
ITEM_WORDS = generate_words(100, 24)
BENCHMARK = [
    (3, text(100, 24)),
    (8, text(100, 24)),
    (4, None),
    (5, "one id"),
    (None, text(101, 9)),
]


def embed_in_filler_text(*fragments: list[str]) -> str:
    return " ".join(
        f"{text(200 + n, 10)} {' '.join(fragment)}"
        for n, fragment in enumerate(fragments)
    )


CONTAMINATED_CASES = [
    (20, embed_in_filler_text(ITEM_WORDS).upper().replace(" ", ", "), 3, 1.0),
    (
        21,
        embed_in_filler_text(ITEM_WORDS[16:], ITEM_WORDS[:8], ITEM_WORDS[8:16]),
        3,
        1.0,
    ),
    (22, embed_in_filler_text(ITEM_WORDS[:12]), 3, 0.5),
    (2, embed_in_filler_text(ITEM_WORDS[6:], generate_words(101, 5)), 3, 0.75),
    (None, text(300, 30_000) + " " + text(101, 9), None, 1.0),
]
NEAR_MISSES = [
    (30, embed_in_filler_text(ITEM_WORDS[:11])),
    (31, embed_in_filler_text(ITEM_WORDS[:8], ITEM_WORDS[:8], ITEM_WORDS[:8])),
    (32, embed_in_filler_text(*(ITEM_WORDS[i : i + 3] for i in range(0, 24, 3)))),
]


def find_tiles_brute_force(item: list, document: list, min_length: int) -> list[tuple]:
    item, document, tiles = list(item), list(document), []

    def get_match_length(item_pos: int, doc_pos: int) -> int:
        pairs = zip([*item[item_pos:], "end"], [*document[doc_pos:], "other end"])
        return next(length for length, (a, b) in enumerate(pairs) if a != b)

    while item and document:
        starts = (
            (item_pos, doc_pos)
            for item_pos in range(len(item))
            for doc_pos in range(len(document))
        )
        item_pos, doc_pos = max(starts, key=lambda pair: get_match_length(*pair))
        if (length := get_match_length(item_pos, doc_pos)) < min_length:
            break
        item[item_pos : item_pos + length], document[doc_pos : doc_pos + length] = [
            "x"
        ] * length, ["y"] * length
        tiles.append((item_pos, doc_pos, length))
    return sorted(tiles)


@given(*[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 4))
@settings(deadline=None, max_examples=300, derandomize=True)
def test_tiles_match_brute_force(item, document, min_length):
    hashed = (mix64(np.array(words, np.uint64)) for words in (item, document))
    assert greedy_tiles(*hashed, min_length) == find_tiles_brute_force(
        item, document, min_length
    )


def test_words_ignore_case_unicode_composition_and_punctuation():
    words = Words(["Straße—CAFÉ, 42!", "", "strasse cafe\u0301 42", "中文abc"])
    assert words.offsets.tolist() == [0, 3, 3, 6, 9]
    assert words.of_text(0).tolist() == words.of_text(2).tolist()
    assert words.spelled(np.arange(6, 9)) == ["中", "文", "abc"]


def test_finds_items_with_shared_template():
    template = text(400, 8)
    items = [f"{template} {text(seed, 12)}" for seed in range(60)] + [
        f"{template} alone"
    ]
    texts = [template, f"{template} between {text(7, 4)}"]
    actual = [match[:3] for match in SeedIndex(items, 4, 0.5).matches(texts)]
    assert actual == [(0, 60, 8 / 9), (1, 7, 0.6), (1, 60, 8 / 9)]


@pytest.mark.parametrize("block_bytes", [2**20, 100])
def test_flags_and_drops_only_contaminated_rows(spark, as_if_large, block_bytes):
    clean_rows = make_edge_case_rows() + NEAR_MISSES
    corpus_df = create_documents_df(
        spark, clean_rows + [case[:2] for case in CONTAMINATED_CASES]
    )
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, BENCHMARK)
    config = TilingConfig(block_bytes=block_bytes)
    actual = (
        flag_contamination(corpus_df, benchmark_df, config).drop("n_items").collect()
    )
    expected = [
        (doc_id, True, item_id, coverage)
        for doc_id, _, item_id, coverage in CONTAMINATED_CASES
    ]
    assert Counter(actual) == Counter(
        expected + [(i, False, None, 0.0) for i, _ in clean_rows]
    )
    clean_df = drop_contaminated(corpus_df, benchmark_df, config)
    assert Counter(clean_df.collect()) == Counter(
        create_documents_df(spark, clean_rows).collect()
    )


def test_matches_include_tile_positions(spark):
    matches_df = find_matches(
        create_documents_df(spark, [CONTAMINATED_CASES[1][:2]]),
        create_df(spark, BENCHMARK_SCHEMA, BENCHMARK),
    )
    assert matches_df.first().tiles == [(0, 28, 8), (8, 46, 8), (16, 10, 8)]


def test_empty_tables(spark):
    assert flag_contamination(
        create_documents_df(spark, []), create_df(spark, BENCHMARK_SCHEMA, BENCHMARK)
    ).isEmpty()
    assert (
        drop_contaminated(
            create_documents_df(spark, NEAR_MISSES),
            create_df(spark, BENCHMARK_SCHEMA, []),
        ).count()
        == 3
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"[^\W_]+", row["text"].casefold()))

    items = list(map(normalize_text, read_rows(medium, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_rows(medium, "documents")
    }
    contaminated_ids = {
        doc_id
        for doc_id, content in texts.items()
        if any(item in content for item in items)
    }
    actual = queries.benchmark_contamination(spark, medium).collect()
    assert (
        contaminated_ids
        and {row.doc_id for row in actual if row.coverage == 1} == contaminated_ids
    )
    assert sum(row.contaminated for row in actual) <= 1.2 * len(contaminated_ids)
