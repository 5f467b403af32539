"""Binary classification metrics.

Inputs have a 0/1 ``label`` and a ``score``. Metrics are computed per group of ``group_cols``, such as model and
dataset. Groups may be heavily skewed, with one holding most of the rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    try_divide,
)

from clickmill.functions.sketches import merge_group_key
from clickmill.operators.ordering import add_running_totals

# Decision thresholds for the wide model and the daily model, respectively.
DEFAULT_THRESHOLD = 0.5
STRICT_THRESHOLD = 0.8


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 label and a score in [0, 1], which also excludes nulls and NaN."""
    return predictions.filter(col("label").isin(0, 1) & col("score").between(0.0, 1.0))


def with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    """Add ``predicted``: 1 if the score is at or above the threshold, else 0."""
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _is_positive() -> Column:
    return col("label") == 1


def _class_count_exprs() -> list[Column]:
    return [
        count_if(_is_positive()).alias("positives"),
        count_if(~_is_positive()).alias("negatives"),
    ]


def compute_threshold_metrics(
    scored: DataFrame, group_cols: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute the confusion matrix, accuracy, per-class precision and positive-class recall at each threshold."""
    actual_positive = _is_positive()
    predicted_positive = col("score") >= col("threshold")
    counts = (
        scored.withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy(*group_cols, "threshold")
        .agg(
            count_if(predicted_positive & actual_positive).alias("tp"),
            count_if(predicted_positive & ~actual_positive).alias("fp"),
            count_if(~predicted_positive & actual_positive).alias("fn"),
            count_if(~predicted_positive & ~actual_positive).alias("tn"),
        )
    )
    tp, fp, fn, tn = (col(name) for name in ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "accuracy": (tp + tn) / (tp + fp + fn + tn),
            "precision_0": try_divide(tn, tn + fn),
            "precision_1": coalesce(try_divide(tp, tp + fp), lit(0.0)),
            "recall_1": try_divide(tp, tp + fn),
        }
    )


def _compute_cumulative_counts(
    scored: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the class counts per distinct score, and the cumulative ``tp`` and ``fp`` at or above that score."""
    per_score = scored.groupBy(*group_cols, "score").agg(*_class_count_exprs())
    return add_running_totals(
        per_score, group_cols, [desc("score")], {"tp": "positives", "fp": "negatives"}
    )


def compute_roc_points(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC curve, using each distinct score as a threshold."""
    return _compute_cumulative_counts(scored, group_cols).select(
        *group_cols,
        col("score").alias("threshold"),
        "tp",
        "fp",
        try_divide("tp", "total_tp").alias("tpr"),
        try_divide("fp", "total_fp").alias("fpr"),
        (col("tp") / (col("tp") + col("fp"))).alias("precision_1"),
    )


def _auc_expr() -> Column:
    """Return AUC as the fraction of positive-negative pairs where the positive scores higher. Ties count as half."""
    u_statistic = F.sum(col("negatives") * (col("tp") - col("positives") / 2))
    return try_divide(
        u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
    ).alias("auc")


def compute_exact_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the class counts and the area under the ROC curve. AUC is null if either class is absent."""
    totals = (F.sum(name).alias(name) for name in ("positives", "negatives"))
    return (
        _compute_cumulative_counts(scored, group_cols)
        .groupBy(*group_cols)
        .agg(*totals, _auc_expr())
    )


def compute_approx_auc(
    scored: DataFrame, group_cols: Sequence[str], tolerance: float = 0.002
) -> DataFrame:
    """Approximate ``compute_exact_auc`` within ``tolerance``, in a single pass that shuffles only quantile sketches.

    Each class is split into merge groups, and each of those is summarized by 2/tolerance evenly spaced quantiles
    weighted by its row count. The error in a class's CDF is then at most tolerance/4, plus tolerance/8 from the
    sketch, and the errors of the two classes add up. The bound is rank-based, so it holds for any score distribution.
    """
    num_quantiles = math.ceil(2 / tolerance)
    probabilities_sql = ", ".join(
        f"{(i + 0.5) / num_quantiles:.12f}D" for i in range(num_quantiles)
    )
    sketches = scored.groupBy(*group_cols, "label", merge_group_key()).agg(
        count("*").alias("size"),
        percentile_approx(
            "score", expr(f"array({probabilities_sql})"), 4 * num_quantiles
        ).alias("quantiles"),
    )
    weight, label = col("size"), col("label")
    curve = (
        sketches.withColumn("score", explode("quantiles"))
        .groupBy(*group_cols, "score")
        .agg(
            F.sum(weight * label).alias("positives"),
            F.sum(weight * (1 - label)).alias("negatives"),
        )
        .withColumn(
            "tp",
            F.sum("positives").over(
                Window.partitionBy(*group_cols).orderBy(desc("score"))
            ),
        )
    )
    totals = (
        expr(f"sum({name}) DIV {num_quantiles}").alias(name)
        for name in ("positives", "negatives")
    )
    return curve.groupBy(*group_cols).agg(*totals, _auc_expr())


def summarize_metrics(
    scored: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Join the exact AUC with the threshold metrics. ``scored`` is read twice, so materialize it first."""
    return compute_exact_auc(scored, group_cols).join(
        compute_threshold_metrics(scored, group_cols, [threshold]), list(group_cols)
    )
