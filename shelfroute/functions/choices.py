"""Conditional expressions that map conditions to labels and labels to codes."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, col, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    return any_of(col(name).isNull() for name in columns)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: Column | str | None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    return _build_case_when(
        [(condition, label) for label, condition in conditions.items()], otherwise
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions."""
    labels = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return array_remove(array(*labels), "")


def decode(value: Column, mapping: Mapping[str, Column | str | int]) -> Column:
    """Look up ``value`` in ``mapping``, returning null if there is no match."""
    return _build_case_when(
        [(value == key, result) for key, result in mapping.items()], None
    )


def _build_case_when(
    branches: list[tuple[Column, object]], otherwise: object
) -> Column:
    case_expr = when(*branches[0])
    for condition, result in branches[1:]:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(otherwise)
