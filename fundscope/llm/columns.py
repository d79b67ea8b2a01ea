"""Helpers for longer expressions on Spark columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    Inside the function of an array operation, a plain column expression would be computed
    again for every element.
    """
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, ``combine`` over all elements up to it.

    Each step doubles how far back an element looks, so long arrays take few steps.
    ``combine`` must not depend on how its operands are grouped.
    """
    steps = F.slice(F.array(*[F.lit(1 << k) for k in range(30)]), 1,
                    F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(steps, values, lambda done, step: F.transform(done, lambda x, i: F.when(
        i >= step, combine(F.get(done, i - step), x)).otherwise(x)))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    used = {c.lower() for c in docs.columns}
    while name.lower() in used:
        name += "_"
    return name
