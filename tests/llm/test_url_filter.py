"""Tests for URL rules and the character n-gram language models. All URLs are synthetic."""

import math
from collections import Counter, defaultdict

import pytest
import xxhash

from breachlens.llm import queries, url_filter
from breachlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    apply_rules,
    classify_urls,
)
from tests.llm.corpora import PAGE_SCHEMA, create_documents_df, generate_words
from tests.support import read_rows

URL_CASES = {
    "http://a.NET/x?y#z": ("a.net", "/x", "net/", BLOCK),
    "http://net/": ("net", "/", "net/", BLOCK),
    "http://a.net": ("a.net", "", None, None),
    "http://a.net?/": ("a.net", "", None, None),
    "http://internet/": ("internet", "/", None, None),
    "http://a.net:80/": ("a.net:80", "/", None, None),
    "https://m.Example.net/en/1": ("m.example.net", "/en/1", "example.net/en/", ALLOW),
    "https://badexample.net/en/1": ("badexample.net", "/en/1", "net/", BLOCK),
    "https://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK),
    "x://example.com/de/#://org/fr/": ("example.com", "/de/", "example.com/de/", BLOCK),
    "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", ALLOW),
    "example.net/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def create_pages_df(spark, urls):
    return create_documents_df(
        spark, [(n, url, None) for n, url in enumerate(urls)], PAGE_SCHEMA
    )


def compute_reference_score(
    url: str, examples: list[tuple[str, str]], min_context_share: float
) -> float:
    def extract_ngrams(raw_url: str):
        padded = "\x1e" * 4 + raw_url.lower() + "\x1f"
        positions = range(4, len(padded))
        return [
            ([padded[pos - order : pos] for order in range(5)], padded[pos])
            for pos in positions
        ]

    ngram_counts = defaultdict(Counter)
    context_counts = Counter()
    for example_url, verdict in examples:
        for contexts, symbol in extract_ngrams(example_url):
            context_counts.update(contexts)
            for context in contexts:
                ngram_counts[verdict, context][symbol] += 1

    def estimate_probability(verdict: str, contexts: list[str], symbol: str) -> float:
        p = 1 / 97
        for context in contexts:
            if (counts := ngram_counts[verdict, context]) and context_counts[
                context
            ] >= min_context_share * context_counts[""]:
                p = (counts[symbol] + len(counts) * p) / (counts.total() + len(counts))
        return p

    ratios = [
        estimate_probability(BLOCK, *ngram) / estimate_probability(ALLOW, *ngram)
        for ngram in extract_ngrams(url)
    ]
    return sum(map(math.log, ratios)) / len(ratios)


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_rules(create_pages_df(spark, URL_CASES), queries.URL_RULES)
    assert {row.url: row[2:] for row in result_df.collect()} == URL_CASES


def test_classifies_unseen_hosts_by_character_ngrams(
    spark, built_ins_only, as_if_large
):
    def make_url(seed: int, is_spam: bool, domain: str) -> str:
        host, page = generate_words(seed, 2)
        return f"http://{host}.{domain}/" + (
            f"win-cash-{seed}?x" if is_spam else f"docs/{page}"
        )

    rules = [Rule(BLOCK, "bad", "/"), Rule(ALLOW, "good", "/")]
    known_urls = [
        make_url(n, n % 2 == 0, "good" if n % 2 else "bad") for n in range(400)
    ]
    unseen_urls = {
        make_url(n, n % 2 == 0, "example"): ALLOW if n % 2 else BLOCK
        for n in range(400, 500)
    }
    edge_cases = [
        *URL_CASES,
        "http://long.example/" + "é" * 200_000,
        *[known_urls[0]] * 50,
    ]
    results = classify_urls(
        create_pages_df(spark, [*known_urls, *unseen_urls, *edge_cases]), rules
    ).collect()
    assert Counter(row.url for row in results) == Counter(
        [*known_urls, *unseen_urls, *edge_cases]
    )
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.p_block <= 1 for row in results
    )
    assert sum(unseen_urls.get(row.url) == row.verdict for row in results) >= 98


@pytest.mark.parametrize(
    "urls", [[], [None, "http://a.com/"], ["http://a.net/", "http://a.com/"]]
)
def test_only_rules_block_when_a_training_class_is_missing(spark, urls):
    results = classify_urls(create_pages_df(spark, urls), queries.URL_RULES).collect()
    assert {row.url: row.verdict for row in results} == {
        url: BLOCK if url == "http://a.net/" else ALLOW for url in urls
    }


def test_scoring_handles_column_name_collisions(spark):
    pages_df = create_pages_df(spark, URL_CASES)
    scored_df = UrlModel.fit(apply_rules(pages_df, queries.URL_RULES)).with_scores(
        pages_df, "page_id"
    )
    assert sorted(scored_df.columns) == sorted([*pages_df.columns, "p_block"])
    actual = [(row.digest, type(row.score)) for row in scored_df.collect()]
    assert actual == [("own", float)] * len(URL_CASES)


def test_query_scores_match_reference_implementation(spark, medium, monkeypatch):
    monkeypatch.setattr(url_filter, "MIN_CONTEXT_SHARE", 0.001)
    urls = {page["page_id"]: page["url"] for page in read_rows(medium, "pages")}
    results = queries.url_verdicts(spark, medium).collect()
    assert sorted(row.page_id for row in results) == sorted(urls)

    def is_in_training_split(url: str) -> bool:
        return (
            int.from_bytes(xxhash.xxh64_digest(url.encode(), 42), signed=True) % 1000
            >= 200
        )

    labelled_urls = {(urls[row.page_id], row.verdict) for row in results if row.rule}
    examples = [
        example for example in labelled_urls if is_in_training_split(example[0])
    ]
    for row in results[:20]:
        expected = compute_reference_score(urls[row.page_id], examples, 0.001)
        assert row.score == pytest.approx(expected, abs=1e-5)
