"""Test PII detection against reference regexes. All names, numbers and keys are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from breachlens.llm import queries
from breachlens.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpora import create_documents_df, make_edge_case_rows
from tests.support import read_rows


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *(
        "a@b.c",
        "x_y",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "+1 (555) 010-0199",
        "😀",
        "\n",
        "0",
        "255",
    ),
    *(
        "1.2.3.4",
        "0000000000001.2.3.256",
        "4111 1111 1111 1111",
        "4111111111111112",
        "(",
        ")",
    ),
]
EXTENDED_PII_CASES = {
    "Please call (415) 555-0134 today.": [("local_phone", "(415) 555-0134")],
    "Her SSN is 078-05-1120, she said.": [("national_id", "078-05-1120")],
    "He was born on 1984-03-07 in town.": [("birth_date", "1984-03-07")],
    "Pay to DE00 1234 5678 9012 3456 78 now.": [
        ("iban", "DE00 1234 5678 9012 3456 78")
    ],
    "She lives at 12 Maple Street, upstairs.": [("address", "12 Maple Street")],
    "Try jo [at] example [dot] org instead.": [
        ("spelled_email", "jo [at] example [dot] org")
    ],
    "Dear Tavik Zorbal, we met Maria Quill.": [
        ("name", "Tavik Zorbal"),
        ("name", "Maria Quill"),
    ],
    "It was signed Peter Quill.": [("name", "Peter Quill")],
    "Set api_key='made1up2for3this4test5' first.": [
        ("credential", "made1up2for3this4test5")
    ],
    "The secret is xoxb-made-up-for-test-1.": [
        ("credential", "xoxb-made-up-for-test-1")
    ],
    "In 2020 the key was counterrevolutionaries.": [],
    "Ring +1 (415) 555-0134 instead.": [],
    "See order 415-555-0134 and part X078-05-1120Y.": [],
    "It was released on 2020-01-05 under the General Public License.": [],
    "We went to George Mason University and Red Rock.": [],
    "His card number is 4111 1111 1111 1112.": [],
}


def find_base_pii_spans(content: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_PII_RULES.items()
        if kind != "email" or "@" in (content or "")
        for match in re.finditer(pattern, content or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark, built_ins_only):
    rng = random.Random(0)
    rows = [
        (100 + n, "".join(rng.choices(TEXT_FRAGMENTS, k=12))) for n in range(1500)
    ] + make_edge_case_rows()
    actual = find_personal_data(create_documents_df(spark, rows)).collect()
    base_spans = Counter(
        (row.doc_id, *(span[:3] for span in row.spans if span.is_base))
        for row in actual
    )
    assert base_spans == Counter(
        (doc_id, *find_base_pii_spans(content)) for doc_id, content in rows
    )


def test_pathological_inputs_do_not_overflow_stack_or_hang(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 20_000,
    ]
    pii_df = find_personal_data(
        create_documents_df(spark, enumerate([*texts, "Ab " * 50_000, "1." * 50_000]))
    )
    assert [len(row.spans) for row in sorted(pii_df.collect())] == [
        0,
        0,
        1,
        20_000,
        0,
        12_500,
    ]


def test_classifier_adds_spans_supported_by_labeling_functions(spark):
    texts = list(EXTENDED_PII_CASES)
    extended_spans = {
        texts[n]: [(s.kind, texts[n][s.start : s.end]) for s in spans if not s.is_base]
        for n, spans in find_personal_data(
            create_documents_df(spark, list(enumerate(texts)) * 20)
        ).collect()
    }
    assert extended_spans == EXTENDED_PII_CASES


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = labels * np.where(rng.random((50_000, 4)) < true_reliabilities, 1, -1)
    votes, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert estimate_reliabilities(votes, counts) == pytest.approx(
        true_reliabilities, abs=0.015
    )


def test_reliability_drops_to_chance_only_when_mostly_outvoted():
    votes = np.array([[1, 0, 0], [1, -1, -1]])
    assert estimate_reliabilities(votes, np.array([10**9, 10**6]))[0] > 0.9
    assert estimate_reliabilities(votes, np.array([10**6, 10**9]))[0] == 0.5


def test_redaction_changes_only_pii_spans(spark, built_ins_only):
    redactions = {
        "\ufeff😀 jo@example.org\ufeff, 10.0.0.1": "\ufeff😀 [EMAIL]\ufeff, [IP]",
        "x 1.2.3.4@example.org y": "x [EMAIL] y",
        "+3056 9309 0259 04 and on": "[PHONE] and on",
    }
    redacted_df = redact_personal_data(
        create_documents_df(spark, [*make_edge_case_rows(), *enumerate(redactions)])
    )
    expected_df = create_documents_df(
        spark, [*make_edge_case_rows(), *enumerate(redactions.values())]
    )
    assert Counter(redacted_df.collect()) == Counter(expected_df.collect())


def test_empty_tables(spark):
    assert find_personal_data(create_documents_df(spark, [])).isEmpty()
    assert redact_personal_data(create_documents_df(spark, [])).isEmpty()


def test_query_counts_and_hashes_base_spans(spark, medium):
    def serialize_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for row in read_rows(medium, "documents"):
        spans = find_base_pii_spans(row["text"])
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_PII_RULES)
        digest = hashlib.sha256(serialize_spans(spans).encode()).hexdigest()
        tokens = re.finditer(r'(?<=token = ")\w+', row["text"], re.IGNORECASE)
        spans = sorted(
            [*spans, *(("credential", *t.span()) for t in tokens)], key=lambda s: s[1]
        )
        expected.append((row["doc_id"], *counts, digest, serialize_spans(spans)))
    assert sorted(queries.personal_data(spark, medium).collect()) == sorted(expected)
