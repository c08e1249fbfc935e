"""Fixtures for the corpus operator tests."""

import re

import pytest

from breachlens.llm.vocabulary import Vocabulary, load_vocabulary
from tests.llm.corpora import get_tokenizer_path
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary(get_tokenizer_path())


@pytest.fixture
def built_ins_only(spark, monkeypatch):
    """Fail on write or collect if the plan has a Python UDF, or a Cartesian or nested loop join."""
    df_class = type(spark.range(0))
    write = df_class.write.fget
    collect = df_class.collect

    def validate_plan(df):
        assert not re.search(
            "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
        )
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda df: write(validate_plan(df)))
    )
    monkeypatch.setattr(df_class, "collect", lambda df: collect(validate_plan(df)))
