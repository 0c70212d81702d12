"""Let bindings for reusing an expensive subexpression within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches, but a
    lambda's argument is evaluated once, however often it is referenced.
    """
    return transform(array(value), body)[0]
