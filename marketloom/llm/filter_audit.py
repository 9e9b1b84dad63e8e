"""Measure how many rows each filter removes under every possible filter order.

Filters overlap, so the removal count that a pipeline logs for a filter depends on its position as much as on the filter
itself. A single pass counts the rows removed by each *coalition* (subset) of filters. The counts for any step of any
order are then differences between two coalitions.

Removals are attributed to filters by Shapley value, computed as the least-squares additive fit to the coalition counts,
weighted by the Shapley kernel and constrained to sum to the total removals (Charnes et al., 1988; Lundberg and Lee,
2017). The normal equations are solved with rational arithmetic, so the values are exact.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    length,
    lit,
    map_from_arrays,
    min_by,
    raise_error,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from marketloom.functions.arrays import constant_array
from marketloom.llm.columns import (
    WORD_PATTERN,
    pack_passthrough_columns,
    text_digest,
    sanitized_text_column,
)
from marketloom.operators.joins import skew_aware_join

# Seven filters have 5,040 permutations, which produce 35,280 output rows per ``part``.
MAX_FILTERS = 7

_STEP_TYPE = (
    "struct<filter_order: string, step: int, filter: string, member: int, earlier: int>"
)


def with_text_metrics(docs_df: DataFrame) -> DataFrame:
    """Add common filter metrics: ``n_words``, ``n_distinct_words``, ``n_code_points``, ``n_capitals`` (A to Z),
    ``has_symbol`` (any of ``#$%&*|``), and ``text_digest`` for exact deduplication. Null text is treated as empty.
    """
    text, words = col("text"), col("words")
    metrics = {
        "n_words": F.size(words).cast("bigint"),
        "n_distinct_words": F.size(array_distinct(words)).cast("bigint"),
        "n_code_points": length(text).cast("bigint"),
        "n_capitals": regexp_count(text, lit("[A-Z]")).cast("bigint"),
        "has_symbol": text.rlike("[#$%&*|]"),
        "text_digest": text_digest(text),
    }
    packed_df = pack_passthrough_columns(
        docs_df, metrics, text=sanitized_text_column()
    ).withColumn("words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
    return packed_df.select(
        "row.*", *(expr.alias(name) for name, expr in metrics.items())
    )


def with_duplicate_flag(metrics_df: DataFrame) -> DataFrame:
    """Add ``is_copy``, true when a row with a smaller ``doc_id`` has the same ``text_digest``. Scans the input twice.

    Rows with the same id are not duplicates of each other. Rows with a null id are never flagged and never cause
    another row to be flagged.
    """
    packed_df = pack_passthrough_columns(
        metrics_df, ["is_copy"], doc_id=col("doc_id"), key=col("text_digest")
    )
    groups_df = packed_df.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicate_keys_df = groups_df.filter(col("first_id") < col("last_id")).drop(
        "last_id"
    )
    is_duplicate = coalesce(col("doc_id") > col("first_id"), lit(False))
    return skew_aware_join(packed_df, duplicate_keys_df, ["key"], "left").select(
        "row.*", is_duplicate.alias("is_copy")
    )


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
    separator: str = ">",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with that step's ``filter`` and row counts.

    ``filters`` maps each name to its failure condition; ``filter_order`` is the names joined by ``separator``.
    The counts, including zeros, are ``kept`` (remaining after this step), ``removed`` (at this step), ``redundant``
    (fail this filter but were removed earlier), ``unique_fails`` (fail only this filter), one per entry in ``losses``
    (removed at this step despite meeting that condition), and ``shapley`` (``removed`` summed over all orders).

    Null conditions are treated as false, and a null ``part`` as the empty string. Duplicate rows are counted separately.
    Empty input yields no rows. Only one row per task, part and failure bitmask is shuffled.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes between 1 and {MAX_FILTERS} filters, not {len(filters)}"
        )
    losses, full_mask = losses or {}, 2 ** len(filters) - 1
    removals_df = count_coalition_removals(
        df, list(filters.values()), part, list(losses.values())
    )

    def removed_by(coalition: Column | int, metric_idx: int = 0) -> Column:
        return col("removals")[metric_idx][coalition]

    def shapley_value(weights: Column) -> Column:
        return _array_sum(
            zip_with(
                weights, col("removals")[0], lambda weight, removed: weight * removed
            )
        )

    num_orders = math.factorial(len(filters))
    weights = [
        [int(weight * num_orders) for weight in row]
        for row in compute_shapley_weights(len(filters))
    ]
    shapley_df = removals_df.withColumn(
        "shares", transform(constant_array(weights, "array<bigint>"), shapley_value)
    )
    steps_df = shapley_df.select(
        "*",
        inline(
            constant_array(
                _enumerate_filter_steps(list(filters), separator), _STEP_TYPE
            )
        ),
    )

    filter_bit = F.expr("shiftleft(1, member)")
    earlier_mask = col("earlier")

    def removed_at_step(metric_idx: int = 0) -> Column:
        return removed_by(earlier_mask + filter_bit, metric_idx) - removed_by(
            earlier_mask, metric_idx
        )

    return steps_df.select(
        *("part", "filter_order", "step"),
        (col("row_count") - removed_by(earlier_mask + filter_bit)).alias("kept"),
        removed_at_step().alias("removed"),
        (removed_by(filter_bit) - removed_at_step()).alias("redundant"),
        (removed_by(full_mask) - removed_by(full_mask - filter_bit)).alias(
            "unique_fails"
        ),
        *(
            removed_at_step(metric_idx).alias(name)
            for metric_idx, name in enumerate(losses, 1)
        ),
        col("shares")[col("member")].alias("shapley"),
        "filter",
    )


def find_cheapest_orders(audit_df: DataFrame, costs: Mapping[str, int]) -> DataFrame:
    """Return the cheapest ``filter_order`` for each ``part`` of an audit, with its ``cost`` and the ``worst_cost``.

    ``costs`` gives each filter's per-row cost in integer units, such as microseconds. A filter evaluates only the rows
    kept by earlier filters. Sorting by cost per removal is optimal only for independent filters; this accounts for
    overlap. Ties go to the lexicographically smallest ``filter_order``. An empty audit yields no rows.
    """
    filter_name = col("filter")
    cost_map = map_from_arrays(
        constant_array(costs, "string"), lit(list(costs.values())).cast("array<bigint>")
    )
    row_cost = coalesce(
        cost_map[filter_name],
        raise_error(concat(lit("no cost is given for the filter "), filter_name)),
    )
    orders_df = audit_df.groupBy("part", "filter_order").agg(
        F.sum(row_cost * (col("kept") + col("removed"))).alias("cost")
    )
    return orders_df.groupBy("part").agg(
        min_by("filter_order", struct("cost", "filter_order")).alias("filter_order"),
        F.min("cost").alias("cost"),
        F.max("cost").alias("worst_cost"),
    )


def count_coalition_removals(
    df: DataFrame,
    fail_conditions: Sequence[Column],
    part: Column | None = None,
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Return each ``part`` with its ``row_count`` and ``removals``: one array for all rows, then one per condition.

    Element S of each array counts the rows that fail at least one filter whose bit is set in the bitmask S.
    """
    fail_mask = sum(
        when(is_failing, 1 << bit).otherwise(0)
        for bit, is_failing in enumerate(fail_conditions)
    )
    part_key = lit("") if part is None else coalesce(part.cast("string"), lit(""))
    flagged_df = df.select(
        part_key.alias("part"),
        fail_mask.alias("pattern"),
        array(lit(True), *conditions).alias("meets"),
    )
    metric_indices = range(len(conditions) + 1)
    counts = array(
        *(count_if(col("meets")[metric_idx]) for metric_idx in metric_indices)
    ).alias("counts")
    patterns = collect_list(struct("pattern", "counts")).alias("patterns")
    parts_df = (
        flagged_df.groupBy("part", "pattern").agg(counts).groupBy("part").agg(patterns)
    )

    def removal_counts(metric_idx: int) -> Column:
        def removed_by(coalition: Column) -> Column:
            matching = F.filter(
                "patterns", lambda entry: entry["pattern"].bitwiseAND(coalition) != 0
            )
            return _array_sum(
                transform(matching, lambda entry: entry["counts"][metric_idx])
            )

        return transform(
            sequence(lit(0), lit(2 ** len(fail_conditions) - 1)), removed_by
        )

    row_count = _array_sum(transform("patterns", lambda entry: entry["counts"][0]))
    return parts_df.select(
        "part",
        row_count.alias("row_count"),
        array(*map(removal_counts, metric_indices)).alias("removals"),
    )


def compute_shapley_weights(num_players: int) -> list[list[Fraction]]:
    """Return, for each player, the weight of each coalition's value in that player's Shapley value.

    Shapley values minimise the sum over proper coalitions S of kernel(S) * (value(S) - sum of members' values)^2,
    subject to summing to the grand coalition's value. Only the right-hand side of the normal equations depends on the
    coalition values, so the system is solved once, with one column per coalition, and reused for every ``part``.
    """
    num_coalitions = 2**num_players
    lagrange_idx = num_players
    matrix = [
        [Fraction(0)] * (num_players + 1 + num_coalitions)
        for _ in range(num_players + 1)
    ]
    for coalition in range(1, num_coalitions - 1):
        members = [player for player in range(num_players) if coalition >> player & 1]
        size = len(members)
        kernel = Fraction(
            num_players - 1, math.comb(num_players, size) * size * (num_players - size)
        )
        for member in members:
            for column in (*members, num_players + 1 + coalition):
                matrix[member][column] += kernel
    for player in range(num_players):
        matrix[player][lagrange_idx] = matrix[lagrange_idx][player] = Fraction(1)
    matrix[lagrange_idx][-1] = Fraction(1)
    return [row[num_players + 1 :] for row in _solve_gauss_jordan(matrix)[:num_players]]


def _solve_gauss_jordan(matrix: list[list[Fraction]]) -> list[list[Fraction]]:
    """Run Gauss-Jordan elimination on the augmented matrix of a nonsingular square system."""
    for col_idx in range(len(matrix)):
        pivot_row = matrix.pop(
            next(
                row_idx
                for row_idx in range(col_idx, len(matrix))
                if matrix[row_idx][col_idx]
            )
        )
        pivot_row = [value / pivot_row[col_idx] for value in pivot_row]
        matrix = [
            [
                value - row[col_idx] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in matrix
        ]
        matrix.insert(col_idx, pivot_row)
    return matrix


def _enumerate_filter_steps(filter_names: list[str], separator: str) -> list[dict]:
    """List every step of every filter order, with the filter's index and a bitmask of the ``earlier`` filters."""
    return [
        {
            "filter_order": separator.join(filter_names[idx] for idx in order),
            "step": position + 1,
            "filter": filter_names[filter_idx],
            "member": filter_idx,
            "earlier": sum(1 << idx for idx in order[:position]),
        }
        for order in permutations(range(len(filter_names)))
        for position, filter_idx in enumerate(order)
    ]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
