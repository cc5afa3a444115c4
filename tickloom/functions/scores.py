"""Column expressions for classifier outputs stored as one column per class."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exp, greatest, log, when

from tickloom.defaults import CLASS_NAMES, CLASS_WEIGHTS
from tickloom.functions import ColumnOrName, as_column

LOGITS = tuple(f"logit_{name}" for name in CLASS_NAMES)
PROBABILITIES = tuple(f"p_{name}" for name in CLASS_NAMES)


def select_by_class(label: ColumnOrName, values: Sequence[Column | float]) -> Column:
    """Return the element of `values` indexed by the row's class label."""
    return coalesce(
        *[when(as_column(label) == index, value) for index, value in enumerate(values)]
    )


def class_weight(
    target: ColumnOrName = "target", weights: Sequence[float] = CLASS_WEIGHTS
) -> Column:
    """Return the loss weight of the row's class. The defaults upweight the minority buy and sell classes."""
    return select_by_class(target, [float(weight) for weight in weights])


def predict_class(scores: Sequence[ColumnOrName] = LOGITS) -> Column:
    """Return the argmax of the class scores, breaking ties by the lowest class index."""
    best = greatest(*scores)
    return coalesce(
        *[when(as_column(score) == best, index) for index, score in enumerate(scores)]
    ).cast("tinyint")


def shift_logits(logits: Sequence[ColumnOrName] = LOGITS) -> list[Column]:
    """Subtract the maximum logit from each logit to prevent overflow in `exp`."""
    max_logit = greatest(*logits)
    return [as_column(logit) - max_logit for logit in logits]


def softmax(logits: Sequence[ColumnOrName] = LOGITS) -> list[Column]:
    """Convert logits to class probabilities."""
    exp_logits = [exp(logit) for logit in shift_logits(logits)]
    total = reduce(operator.add, exp_logits)
    return [exp_logit / total for exp_logit in exp_logits]


def cross_entropy(
    logits: Sequence[ColumnOrName] = LOGITS, target: ColumnOrName = "target"
) -> Column:
    """Return the negative log probability of the target class; finite for all finite logits."""
    shifted = shift_logits(logits)
    return log(reduce(operator.add, map(exp, shifted))) - select_by_class(
        target, shifted
    )
