"""Train the compression-based toxicity classifier and use it to score and filter documents."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from breachlens.llm.corpus import select_texts, sanitize_text
from breachlens.llm.tasks import prepare_executors, slice_batches
from breachlens.llm.toxicity_model import Example, ToxicityModel
from breachlens.scratch import materialize


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 20_000,
    bytes_per_class: int = 12 * 2**20,
) -> ToxicityModel:
    """Fit the model on a deterministic sample of the deduplicated labeled texts.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and ``toxic`` (0 or 1). Null labels and unknown ids are
            ignored. Texts with conflicting labels are treated as toxic.
        texts_per_class: Maximum number of texts sampled per class (toxic and non-toxic).
        bytes_per_class: Maximum total bytes of text sampled per class.
    """
    texts = select_texts(documents).withColumn("draw", xxhash64("text"))
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("toxic").cast("int") > 0).alias("toxic")
    )
    labeled_df = (
        texts.select("doc_id", "draw", octet_length("text").alias("bytes"))
        .filter(col("bytes") <= bytes_per_class)
        .distinct()
        .join(doc_labels.dropna(), "doc_id")
        .groupBy("draw")
        .agg(F.max("toxic").alias("toxic"), F.max("bytes").alias("bytes"))
    )
    labeled_df = materialize(labeled_df, "labelled-texts")
    non_toxic_df, toxic_df = (
        labeled_df.filter(col("toxic") == label).orderBy("draw").limit(texts_per_class)
        for label in (False, True)
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
    sampled_df = non_toxic_df.union(toxic_df).withColumn("bytes", cumulative_bytes)
    sampled_df = broadcast(sampled_df.filter(col("bytes") <= bytes_per_class))
    sample = sorted(
        texts.join(sampled_df, "draw")
        .select("toxic", "draw", "text")
        .distinct()
        .collect()
    )
    class_weights = {
        label: total / max(1, sum(row.toxic == label for row in sample))
        for label, total in labeled_df.groupBy("toxic").count().collect()
    }
    return ToxicityModel.fit(
        [Example(row.text, row.toxic, class_weights[row.toxic]) for row in sample]
    )


def predict_toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the toxicity probability of each row's full ``text``. No other column is read.

    Null or empty texts get the same score as any text with no suspicious window.
    """
    prepare_executors(spark)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_slice in slice_batches(
            pa.record_batch({"text": batch}) for batch in batches
        ):
            yield pa.array(model.score(batch_slice["text"].to_pylist()))

    return arrow_udf(score, "double")(sanitize_text())


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns and duplicate rows."""
    return documents.filter(predict_toxicity(documents.sparkSession, model) < threshold)
