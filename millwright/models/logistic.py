"""Logistic regression on named feature expressions, trained with MLlib and scored in SQL."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame

from millwright.functions.sql import aliased_columns
from millwright.models.linear import (
    constant,
    feature_means,
    feature_vector,
    impute_with_means,
    linear_predictor_expr,
)
from millwright.sources.workspace import checkpoint_rows

# Must be finite: MLlib multiplies each bound by its feature's standard deviation, which may be 0.
_UNBOUNDED = 1e9


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier with one log-odds SQL expression per class.

    The expressions are plain strings, so they can be persisted and applied to streaming DataFrames.
    """

    log_odds: tuple[str, ...]

    def probability(self, label: int) -> str:
        """Return a SQL expression for the probability of the given class."""
        target_logit = self.log_odds[label]
        other_terms = (
            f"exp({logit} - {target_logit})"
            for class_id, logit in enumerate(self.log_odds)
            if class_id != label
        )
        return f"(1 / (1 + {' + '.join(other_terms)}))"

    def most_likely(self) -> str:
        """Return a SQL expression for the label of the most probable class."""
        candidates = (
            f"named_struct('odds', {logit}, 'label', {label})"
            for label, logit in enumerate(self.log_odds)
        )
        return f"greatest({', '.join(candidates)}).label"


def fit_classifier(
    df: DataFrame,
    features: Mapping[str, str],
    label_expr: str,
    num_classes: int = 2,
    balanced: bool = False,
    alarming: Collection[str] = (),
) -> Classifier:
    """Fit a classifier on all rows to predict ``label_expr``, a zero-based class label. Features may be null.

    Rows with identical features and label are first aggregated into one weighted example. With
    coarsely binned features, this bounds the training set regardless of the table size.
    ``balanced`` gives each class the same total weight. Features in ``alarming`` have a monotonic
    constraint: increasing one never raises the probability of class 0. If the data has fewer than
    two classes, the classifier falls back to smoothed class frequencies.
    """
    examples = checkpoint_rows(
        df.groupBy(*aliased_columns(features, label=label_expr)).agg(
            *aliased_columns(weight="count(*)")
        )
    )
    class_counts = dict(examples.groupBy("label").sum("weight").collect())
    if len(class_counts) < 2:
        return Classifier(
            tuple(
                constant(log(class_counts.get(class_id, 0) + 1))
                for class_id in range(num_classes)
            )
        )

    # MLlib requires consecutive labels, so classes without examples are excluded and never predicted.
    observed_classes = sorted(class_counts)
    label_index = f"int(array_position(array{tuple(observed_classes)}, label)) - 1"
    class_weights = ", ".join(
        constant(sum(class_counts.values()) / class_counts[class_id] if balanced else 1)
        for class_id in observed_classes
    )
    means = feature_means(examples, features, "weight")
    training_df = examples.select(
        feature_vector(means),
        *aliased_columns(
            label=label_index, weight=f"weight * array({class_weights})[{label_index}]"
        ),
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1e-3, tol=1e-4, maxIter=50
    )
    if alarming:
        lower_bounds = [
            0 if name in alarming and class_id else -_UNBOUNDED
            for name in features
            for class_id in observed_classes
        ]
        upper_bounds = [
            0 if name in alarming and not class_id else _UNBOUNDED
            for name in features
            for class_id in observed_classes
        ]
        estimator.setLowerBoundsOnCoefficients(
            DenseMatrix(len(observed_classes), len(features), lower_bounds)
        )
        estimator.setUpperBoundsOnCoefficients(
            DenseMatrix(len(observed_classes), len(features), upper_bounds)
        )
    model = estimator.fit(training_df)

    log_odds = ["double('-inf')"] * num_classes
    for class_id, intercept, coefficients in zip(
        observed_classes,
        model.interceptVector.toArray(),
        model.coefficientMatrix.toArray(),
    ):
        log_odds[class_id] = linear_predictor_expr(
            intercept, coefficients, impute_with_means(features, means)
        )
    return Classifier(tuple(log_odds))
