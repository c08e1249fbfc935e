"""Synthetic test documents. None of the text is real data."""

import os
import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.support import create_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document",
    "digest",
    "score",
    "spans",
    "length",
    "count",
    "word",
    "_salt",
    "original",
)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya ze an en or".split()


def generate_words(seed: int, words: int) -> list[str]:
    """Generate random words. Different seeds are unlikely to share a long n-gram."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(words)]


def text(seed: int, words: int) -> str:
    """Return the output of ``generate_words`` as a space-separated string."""
    return " ".join(generate_words(seed, words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, non-Latin scripts, and duplicate IDs and rows."""
    return [
        (7, "Plain words, and more words."),
        (-3, None),
        (4, ""),
        (5, " \n\t "),
        (None, "a row without an id"),
        (6, "It's İstanbul's ΟΔΟΣ: 中文 😀 e\u0301 <|endoftext|> 3.14\x00\xa0!"),
        (8, text(1, 30_000)),
        (9, "x" * 20_000),
        (2, "one id"),
        (2, "for two texts"),
        (1, "a repeated row"),
        (1, "a repeated row"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable, schema: dict = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    return create_df(spark, schema, rows).selectExpr(
        "*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_token_ids(
    content: str | None, name: str = "word_bpe_49k.json"
) -> list[int]:
    """Return the token IDs produced by the ``tokenizers`` library."""
    return _library(name).encode(content or "", add_special_tokens=False).ids


@cache
def _library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))
