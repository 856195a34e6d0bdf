"""Let bindings (local variables) for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once.

    Spark doesn't eliminate common subexpressions inside array functions and conditionals.
    """
    return F.transform(F.array(value), body)[0]
