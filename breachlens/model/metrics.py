"""Model evaluation metrics. Functions take scored cells unless documented otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    exp,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from breachlens.functions.numbers import null_to_zero, ratio_or_zero
from breachlens.operators.ordering import with_group_position_by_block

DECILES = 10

_PERCENT = 100
_SCORE_BLOCKS = 4096


def compute_metrics(
    scored: DataFrame, by: Sequence[str] = (), **means: Column
) -> DataFrame:
    """Compute ``test_rows``, ``positives``, exact ``auc`` and each keyword column's mean per group.

    AUC is the probability that a positive scores higher than a negative, with ties counted as half.
    It is null if either class is missing. Concordant pairs are counted within narrow score blocks
    first and then across blocks, so no single task has to sort all scores.
    """
    block = floor(col("p_high_impact") * _SCORE_BLOCKS).alias("block")
    weight = col("row_count")
    totals = scored.groupBy(*by, block, "p_high_impact").agg(
        _rows(col("label") == 1).alias("positives"),
        _rows(col("label") == 0).alias("negatives"),
        *(
            F.sum(value.cast("double") * weight).alias(name)
            for name, value in means.items()
        ),
    )
    positives = col("positives").cast("double")
    negatives = col("negatives")
    totals = totals.withColumn("wins", positives * negatives / 2)
    for keys, sort_col in (([*by, "block"], "p_high_impact"), (by, "block")):
        negatives_below = (
            F.sum(negatives).over(Window.partitionBy(*keys).orderBy(sort_col))
            - negatives
        )
        totals = (
            totals.withColumn("wins", col("wins") + positives * negatives_below)
            .groupBy(*keys)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("positives", "negatives", "wins", *means)
                )
            )
        )
    test_rows = null_to_zero(col("positives") + negatives)
    return totals.select(
        *by,
        test_rows.alias("test_rows"),
        null_to_zero("positives").alias("positives"),
        *(try_divide(name, test_rows).alias(name) for name in means),
        try_divide("wins", positives * negatives).alias("auc"),
    )


def log_loss(log_odds: Column) -> Column:
    """Return the per-row log loss (natural log), numerically stable for extreme log odds."""
    neg_margin = when(col("label") == 1, -log_odds).otherwise(log_odds)
    return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))


def compute_metrics_by_industry(scored: DataFrame) -> DataFrame:
    """Compute the mean predicted probability, Brier score and AUC per industry."""
    probability = col("p_high_impact")
    squared_error = (probability - col("label")) ** 2
    return compute_metrics(
        scored, ["industry"], mean_probability=probability, brier_score=squared_error
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro/weighted averages, and accuracy."""
    label = col("label")
    predicted = col("predicted")
    supports = [_rows(label == value) for value in (0, 1)]
    test_rows = supports[0] + supports[1]

    def score_class(value: int) -> list[Column]:
        tp = _rows((label == value) & (predicted == value))
        pred_count = _rows(predicted == value)
        denominators = pred_count, supports[value], (pred_count + supports[value]) / 2
        return [ratio_or_zero(tp, denominator) for denominator in denominators]

    def average_scores(weights: Sequence[Column]) -> list[Column]:
        pairs = zip(score_class(0), score_class(1))
        return [
            ratio_or_zero(a * weights[0] + b * weights[1], sum(weights))
            for a, b in pairs
        ]

    report_rows = array(
        _build_report_row("0", score_class(0), supports[0]),
        _build_report_row("1", score_class(1), supports[1]),
        _build_report_row("macro", average_scores([lit(1), lit(1)]), test_rows),
        _build_report_row("weighted", average_scores(supports), test_rows),
    )
    accuracy = ratio_or_zero(_rows(label == predicted), test_rows)
    report = scored.agg(report_rows.alias("lines"), accuracy.alias("accuracy"))
    return report.select(inline("lines"), "accuracy")


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute true and false positive rates and precision at each whole-percent threshold."""
    probability = col("p_high_impact")
    rounded = F.round(probability * _PERCENT)
    max_threshold_met = when(probability >= rounded / _PERCENT, rounded).otherwise(
        rounded - 1
    )
    thresholds = scored.sparkSession.range(0, _PERCENT + 1, numPartitions=1).toDF(
        "threshold_pct"
    )
    bucket_counts = (
        scored.withColumn("threshold_pct", max_threshold_met)
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy(col("threshold_pct").cast("int").alias("threshold_pct"))
        .agg(
            _rows(col("label") == 1).alias("ones"),
            _rows(col("label") == 0).alias("zeros"),
        )
    )
    running_window = Window.orderBy(desc("threshold_pct"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    curve = bucket_counts.select(
        "threshold_pct",
        F.sum("ones").over(full_window).alias("positives"),
        F.sum("zeros").over(full_window).alias("negatives"),
        F.sum("ones").over(running_window).alias("true_positives"),
        F.sum("zeros").over(running_window).alias("false_positives"),
    )
    tp = col("true_positives")
    fp = col("false_positives")
    return curve.withColumns(
        {
            "true_positive_rate": ratio_or_zero(tp, "positives"),
            "false_positive_rate": ratio_or_zero(fp, "negatives"),
            "precision_score": ratio_or_zero(tp, tp + fp),
        }
    )


def compute_calibration(scored_examples: DataFrame) -> DataFrame:
    """Compute predicted and observed rates per risk decile (1 is lowest) of scored breaches."""
    predictions = scored_examples.select("event_id", "label", "p_high_impact")
    ranked = with_group_position_by_block(
        predictions, [], ["p_high_impact", "event_id"]
    )
    decile = expr(f"int((position - 1) * {DECILES} div group_size + 1)")
    return ranked.groupBy(decile.alias("risk_decile")).agg(
        count("*").alias("test_rows"),
        F.sum("label").alias("positives"),
        avg("label").alias("observed_rate"),
        # Clamp the mean so that floating-point error cannot break monotonicity across deciles.
        least(
            greatest(avg("p_high_impact"), F.min("p_high_impact")),
            F.max("p_high_impact"),
        ).alias("mean_probability"),
    )


def _build_report_row(name: str, scores: Sequence[Column], support: Column) -> Column:
    precision, recall, f1 = scores
    return struct(
        lit(name).alias("report_row"),
        precision.alias("precision_score"),
        recall.alias("recall_score"),
        f1.alias("f1_score"),
        support.alias("support"),
    )


def _rows(condition: Column) -> Column:
    """Return an aggregate expression that sums ``row_count`` over cells matching the condition."""
    return null_to_zero(F.sum(when(condition, col("row_count"))))
