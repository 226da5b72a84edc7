"""Evaluation metrics that compare a ``prediction`` column with a ``rating`` column.

Rows with a null prediction are skipped. With ``rounded``, predictions are first rounded to whole
stars, as they would be displayed. They are never clipped to the rating scale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, sqrt, try_divide, var_pop, when

from ratingspark.functions.scores import round_half_even


def prediction_error(rounded: bool = True) -> Column:
    """Return the per-row error, ``prediction - rating``."""
    return (round_half_even("prediction") if rounded else col("prediction")) - col(
        "rating"
    )


def mae(rounded: bool = True) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(prediction_error(rounded)))


def mse(rounded: bool = True) -> Column:
    """Return the mean squared error."""
    return avg(prediction_error(rounded) * prediction_error(rounded))


def rmse(rounded: bool = True) -> Column:
    """Return the root mean squared error."""
    return sqrt(mse(rounded))


def r2(rounded: bool = True) -> Column:
    """Return the coefficient of determination, or null if all ratings are equal."""
    rating = when(isnotnull("prediction"), col("rating"))
    variance = when(F.max(rating) > F.min(rating), var_pop(rating))
    return 1 - try_divide(mse(rounded), variance)


def accuracy() -> Column:
    """Return the fraction of rounded predictions that equal the rating."""
    return avg((prediction_error(rounded=True) == 0).cast("double"))
