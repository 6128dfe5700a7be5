"""Log loss, focal loss (Lin et al., 2017) and the class weights used with them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, ln, sqrt, when

from bindloom.functions.scalars import ColumnOrName, as_column, clip, safe_divide

# Weight and focusing exponent of the focal loss.
FOCAL_ALPHA = 0.25
FOCAL_GAMMA = 2.0
# Cap on the log loss, which would be infinite when the true class has probability 0.
MAX_LOG_LOSS = 100.0
# The class-weighted losses clip probabilities to [EPSILON, 1 - EPSILON].
EPSILON = 1e-7


def true_class_prob(label: ColumnOrName, prob: ColumnOrName) -> Column:
    """Return the predicted probability of the true class."""
    prob = as_column(prob).cast("double")
    return when(as_column(label) == 1, prob).otherwise(1 - prob)


def clip_prob(prob: ColumnOrName, epsilon: float = EPSILON) -> Column:
    """Cast the probability to double and clip it to ``[epsilon, 1 - epsilon]``."""
    return clip(as_column(prob).cast("double"), epsilon, 1 - epsilon)


def log_loss(true_prob: Column) -> Column:
    """Return the negative log of the true-class probability, capped at ``MAX_LOG_LOSS``."""
    return when(true_prob == 0, MAX_LOG_LOSS).otherwise(
        clip(-ln(true_prob), 0, MAX_LOG_LOSS)
    )


def focal_loss(
    true_prob: Column, alpha: float = FOCAL_ALPHA, gamma: float = FOCAL_GAMMA
) -> Column:
    """Return the log loss, down-weighted for well-classified examples."""
    return alpha * F.pow(1 - true_prob, gamma) * log_loss(true_prob)


def inverse_sqrt_weight(frequency: ColumnOrName) -> Column:
    """Return 1/sqrt(frequency), or 0 for a class that does not occur."""
    return safe_divide(lit(1), sqrt(frequency), 0.0)


def balanced_class_weight(n_class: Column, n_other: Column) -> Column:
    """Return the inverse-sqrt weight of a binary class, normalized to a mean label weight of 1."""
    return safe_divide(
        n_class + n_other, (sqrt(n_class) + sqrt(n_other)) * sqrt(n_class), 0.0
    )
