"""Helper for array expressions that must run in time linear in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if reused in nested lambdas.

    An intermediate column isn't enough: Spark may inline it or copy it for each array element.
    """
    return transform(array(value), lambda x: func(x))[0]
