"""Array expressions that operate within a single row and require no shuffle."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, no matter how often ``func`` references it.

    Spark does not eliminate common subexpressions inside higher-order functions.
    """
    return transform(array(value), func)[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array column from a long list of numbers, strings or dates using a single literal."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def last_per_key(entries: Column, key: str) -> Column:
    """Deduplicate an array of structs by the ``key`` field, keeping the last entry. The result is sorted by key."""
    indexed_entries = transform(
        entries,
        lambda entry, index: struct(
            entry[key].alias("key"), index, entry.alias("entry")
        ),
    )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda item, index: ~item["key"].eqNullSafe(
                get(sorted_entries, index + 1)["key"]
            ),
        )

    return bind_once(sort_array(indexed_entries), keep_last_per_key)["entry"]


def partition_point(
    items: Column, max_length: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the elements that satisfy ``predicate`` using binary search. Matching elements must precede all others."""
    steps = lit([1 << power for power in range(max_length.bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            predicate(get(items, acc + step - 1)), acc + step
        ).otherwise(acc),
    )


def bisect_right(sorted_items: Column, length: int, value: Column) -> Column:
    """Count the elements less than or equal to ``value`` in an ascending array of size ``length``."""
    return partition_point(sorted_items, length, lambda element: element <= value)
