"""Test interrupting and resuming pipeline stages."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from breachlens.llm import tasks
from breachlens.llm.stages import run_stages
from breachlens.scratch import materialize, scratch_scope


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    spark.range(10).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def make_filter_stage(condition: str):
    return lambda spark, documents_df, corpus: documents_df.filter(condition)


def exists(uri: str) -> bool:
    return Path(urlparse(uri).path).exists()


def test_failed_run_resumes_after_last_completed_stage(spark, corpus):
    failing_stage = make_filter_stage("raise_error('stopped') IS NULL")
    output_dir = f"{corpus}/output"
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark,
            [("low", make_filter_stage("doc_id < 6")), ("high", failing_stage)],
            corpus,
            output_dir,
        )
    stages = [
        ("low", failing_stage),
        ("high", make_filter_stage("doc_id > 3")),
        ("none", make_filter_stage("false")),
    ]
    results = run_stages(spark, stages, corpus, output_dir)
    assert [(name, row_count) for name, _, row_count in results] == [
        ("low", 6),
        ("high", 2),
        ("none", 0),
    ]
    assert sorted(spark.read.parquet(results[1].folder).collect()) == [(4,), (5,)]
    assert run_stages(spark, stages, corpus, output_dir) == results


def test_resume_rejects_different_stages_or_corpus(spark, corpus):
    stages = [("all", make_filter_stage("true"))]
    output_dir = f"{corpus}/output"
    run_stages(spark, stages, corpus, output_dir)
    for changed_args in (
        ([("other", make_filter_stage("true"))], corpus),
        (stages, f"{corpus}/other"),
    ):
        with pytest.raises(ValueError, match="was begun"):
            run_stages(spark, *changed_args, output_dir)


def test_stage_cleans_up_scratch_tables(spark, corpus):
    scratch_files = []

    def copy_documents(spark, documents_df, corpus):
        materialized_df = materialize(documents_df, "copy")
        scratch_files.extend(materialized_df.inputFiles())
        return materialized_df

    assert (
        run_stages(spark, [("copy", copy_documents)], corpus, f"{corpus}/output")[
            0
        ].rows
        == 10
    )
    assert scratch_files and not any(map(exists, scratch_files))


def test_package_remains_available_to_new_executors_after_scratch_cleanup(
    spark, monkeypatch
):
    py_files = []
    monkeypatch.setattr(tasks, "_applications_with_package", set())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", py_files.append)
    with scratch_scope(spark):
        tasks.prepare_executors(spark)
    assert exists(*py_files)
