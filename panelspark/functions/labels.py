"""Mood class labels and their encodings."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, array_position, get, lit

from panelspark.functions.columns import ColumnOrName, as_column
from panelspark.functions.values import TOLERANCE
from panelspark.study import CLASS_NAMES


def mood_class(
    rating: ColumnOrName,
    low: float = 4,
    high: float = 6,
    tolerance: float = TOLERANCE / 2,
) -> Column:
    """Bin a rating: 0 below ``low``, 1 from ``low`` to ``high`` inclusive, 2 above.

    Null stays null. An imputed rating can miss a threshold through floating-point error, so the
    default tolerance compares to nine decimal places.
    """
    rating = as_column(rating)
    return (rating >= low - tolerance).cast("int") + (rating > high + tolerance).cast(
        "int"
    )


def class_name(label: ColumnOrName) -> Column:
    """Map a class label to ``Low``, ``Medium`` or ``High``."""
    return get(lit(list(CLASS_NAMES)), as_column(label))


def one_hot_label(label: ColumnOrName, num_classes: int = len(CLASS_NAMES)) -> Column:
    """One-hot encode a zero-based label as an integer array."""
    label = as_column(label)
    return array(*((label == index).cast("int") for index in range(num_classes)))


def argmax(scores: ColumnOrName) -> Column:
    """Return the zero-based index of the first maximum in an array."""
    scores = as_column(scores)
    return (array_position(scores, array_max(scores)) - 1).cast("int")
