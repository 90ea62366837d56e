"""Let bindings for reusing a value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` and its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]
