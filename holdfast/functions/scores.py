"""Column expressions for labels, probabilities and confusion-matrix metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.names import ColumnOrName, col
from holdfast.functions.numbers import safe_divide

# Only rows with one of these target values are usable for training.
CHURNED, RETAINED = "Yes", "No"

DECISION_CUTOFF = 0.5


def encode_label(target: ColumnOrName) -> Column:
    """Encode exactly ``Yes`` as 1, exactly ``No`` as 0, and anything else as null."""
    target = col(target)
    return F.when(target == CHURNED, 1).when(target == RETAINED, 0)


def is_valid_label(target: ColumnOrName) -> Column:
    """Check whether ``encode_label`` can encode the target. Never returns null."""
    target = col(target)
    return target.isNotNull() & target.isin(CHURNED, RETAINED)


def is_probability(score: ColumnOrName = "probability") -> Column:
    """Check whether the score is in [0, 1]. Return false for null and NaN."""
    score = col(score)
    return score.isNotNull() & score.between(0, 1)


def is_predicted_positive(probability: ColumnOrName = "probability") -> Column:
    """Check whether the customer is predicted to churn."""
    return col(probability) > DECISION_CUTOFF


def prediction(probability: ColumnOrName = "probability") -> Column:
    return is_predicted_positive(probability).cast("int")


def f1_score(
    true_positives: Column, predicted_positives: Column, actual_positives: Column
) -> Column:
    return safe_divide(2 * true_positives, predicted_positives + actual_positives)


def confusion_metrics() -> dict[str, Column]:
    """Return metric expressions over the columns ``tp``, ``fp``, ``fn`` and ``tn``. A zero denominator yields 0."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    predicted_positives = tp + fp
    actual_positives = tp + fn
    return {
        "accuracy": safe_divide(tp + tn, predicted_positives + fn + tn),
        "precision_score": safe_divide(tp, predicted_positives),
        "recall": safe_divide(tp, actual_positives),
        "f1": f1_score(tp, predicted_positives, actual_positives),
    }
