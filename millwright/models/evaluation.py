"""Evaluation metrics for scores and predicted classes, computed over all rows without sampling.

Scored rows must have a ``label`` of 0 or 1 and a ``score`` between 0 and 1.
"""

from pyspark.sql import DataFrame

from millwright.functions.sql import aliased_columns
from millwright.operators.skew import with_running_totals, with_range_slices

_LABEL_COUNTS = {"positives": "count_if(label = 1)", "negatives": "count_if(label = 0)"}


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute the exact ROC AUC, counting ties as half. Return None unless both classes are present."""
    counts = with_range_slices(
        scored.groupBy("score").agg(*aliased_columns(_LABEL_COUNTS)), ["score"]
    )
    ranked = with_running_totals(counts, [], ["score"], negatives="negatives")
    u_statistic = "sum(positives * (running_negatives - negatives / 2))"
    return ranked.selectExpr(
        f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))"
    ).collect()[0][0]


def threshold_table(scored: DataFrame, steps: int = 20) -> DataFrame:
    """Compute classification metrics at evenly spaced thresholds, flagging scores at or above each ``threshold``.

    ``expected_hits`` is the sum of the flagged scores. It is close to ``hits`` if the scores are well calibrated.
    """
    bins = scored.groupBy(*aliased_columns(band=f"floor(score * {steps})")).agg(
        *aliased_columns(_LABEL_COUNTS, scores="sum(score)")
    )

    def sum_flagged(expr: str) -> str:
        return f"sum(IF(band >= step, {expr}, 0))"

    metrics = {
        "flagged": sum_flagged("positives + negatives"),
        "hits": sum_flagged("positives"),
        "expected_hits": sum_flagged("scores"),
        "precision": f"try_divide({sum_flagged('positives')}, {sum_flagged('positives + negatives')})",
        "recall": f"try_divide({sum_flagged('positives')}, sum(positives))",
        "false_alarm_rate": f"try_divide({sum_flagged('negatives')}, sum(negatives))",
    }
    thresholds = bins.selectExpr(
        "*", f"explode(sequence(0, {steps - 1})) AS step"
    ).groupBy("step")
    return (
        thresholds.agg(*aliased_columns(metrics))
        .selectExpr(f"step / {steps} AS threshold", *metrics)
        .orderBy("threshold")
    )


def confusion_matrix(
    df: DataFrame, label_col: str = "failure_type", pred_col: str = "predicted_type"
) -> DataFrame:
    """Count the ``cases`` for each pair of true and predicted class, with their ``share`` of the true class."""
    counts = df.groupBy(label_col, pred_col).agg(*aliased_columns(cases="count(*)"))
    return counts.selectExpr(
        "*", f"cases / sum(cases) OVER (PARTITION BY {label_col}) AS share"
    ).orderBy(label_col, pred_col)


def macro_recall(
    df: DataFrame, label_col: str = "failure_type", pred_col: str = "predicted_type"
) -> float | None:
    """Return the unweighted mean of per-class recall, or None if the input is empty."""
    recalls = df.groupBy(label_col).agg(
        *aliased_columns(recall=f"avg(int({label_col} <=> {pred_col}))")
    )
    return recalls.selectExpr("avg(recall)").collect()[0][0]
