"""Aggregate expressions for classification metrics. Rows with null inputs are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBABILITY_FLOOR = 1e-15


def clip_probability(probability: Column) -> Column:
    """Clip a probability to at least ``PROBABILITY_FLOOR`` so its log and inverse are finite."""
    return F.when(probability < PROBABILITY_FLOOR, PROBABILITY_FLOOR).otherwise(
        probability
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return F.try_divide(100 * numerator, denominator)


def accuracy(is_correct: Column) -> Column:
    """Return the percentage of correct predictions."""
    return percent(F.count_if(is_correct), F.count(is_correct))


def multiclass_logloss(label_probability: Column) -> Column:
    """Return the mean of ``-ln p``, where p is the predicted probability of the true class."""
    return F.avg(-F.log(clip_probability(label_probability)))


def log_likelihood(label_probability: Column, weight: Column | float = 1.0) -> Column:
    """Return the weighted sum of ``ln p``."""
    return F.zeroifnull(F.sum(F.log(clip_probability(label_probability)) * weight))


def logit_aic(log_likelihood: Column | float, n_params: Column | int) -> Column | float:
    """Compute the Akaike information criterion from columns or scalars."""
    return 2 * n_params - 2 * log_likelihood


def logit_residual_ss(
    label_probability: Column, weight: Column | float = 1.0
) -> Column:
    """Return the weighted working-residual sum of squares of a converged logit.

    This equals Pearson's chi-square, which for one observation per row is the sum of ``1/p - 1``.
    """
    return F.zeroifnull(F.sum((1 / clip_probability(label_probability) - 1) * weight))
