"""Build training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
but the last preserve their input columns. Null text is treated as empty, rows with a null or
duplicate ID are evaluated on their own text, and empty input produces empty output.

When run as a script, it takes a corpus directory and writes the sequences to an output directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from breachlens.llm import queries
from breachlens.llm.corpus import read_table
from breachlens.llm.decontamination import drop_contaminated
from breachlens.llm.near_duplicates import drop_near_duplicates
from breachlens.llm.pii import redact_personal_data
from breachlens.llm.stages import StageResult, run_stages
from breachlens.llm.toxicity import drop_toxic
from breachlens.operators.skew import unique_column_name
from breachlens.scratch import materialize
from breachlens.session import start_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a compression classifier trained on the corpus labels."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type and update ``n_chars`` for changed text. No rows are dropped."""
    original_text_col = unique_column_name(docs, "original")
    redacted_df = redact_personal_data(docs.withColumn(original_text_col, col("text")))
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build training sequences of power-of-two lengths, with token IDs, position and checksum."""
    return queries.training_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def build_corpus(
    spark: SparkSession, corpus_dir: str, output_dir: str
) -> list[StageResult]:
    """Write each stage's documents, then the final sequences with their IDs, to ``output_dir``.

    An interrupted build resumes after its last completed stage when rerun.
    """
    return run_stages(
        spark, [*STAGES[:-1], ("sequences", pack)], corpus_dir, output_dir
    )


def main() -> None:
    """Build the sequences and print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder, or that of a stopped build")
    args = parser.parse_args()
    for result in build_corpus(
        start_session("corpus pipeline"), args.corpus, args.output
    ):
        print(result.name, result.rows, result.folder, sep="\t")


if __name__ == "__main__":
    main()
