"""Type inference and numeric conversion for the text fields of a merged screen.

Types are stored as data, not in the schema: the same field can be numeric in one screen and text in the next. A *rule*
maps a field's profile to ``number``, ``percent`` or ``text``. A ``factor`` is always parsed as a number.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    map_from_entries,
    map_keys,
    replace,
    struct,
    transform_values,
    when,
)

from marketloom.functions.numbers import is_number_cell, parse_cell, parse_number
from marketloom.functions.text import strip
from marketloom.operators.joins import skew_aware_join
from marketloom.operators.reshape import (
    collect_column_names,
    evaluate_once,
    resolve_name_collisions,
)
from marketloom.operators.views import MaterializedViews, field_layout_agg
from marketloom.runtime import materialize

_IS_MAJORITY_NUMERIC = "parsed_count * 2 >= non_null_count"


def explode_cells(merged_df: DataFrame) -> DataFrame:
    """Explode the ``cells`` map into one row per field, with ``field_name`` and ``cell`` columns."""
    # A plain explode makes Spark filter on the map's size first, which would build the map twice.
    exploded_df = merged_df.select(
        "*", explode_outer("cells").alias("field_name", "cell")
    )
    return exploded_df.dropna(subset="field_name").drop("cells")


def profile_fields(merged_df: DataFrame) -> DataFrame:
    """Count the total, non-null, plain numeric and parseable (number or percentage) cells per screen and field."""
    cells_df = explode_cells(merged_df).withColumns(
        {
            "parses": parse_cell(col("cell")).isNotNull(),
            "is_percent": strip(col("cell")).endswith("%"),
        }
    )
    return cells_df.groupBy("screen_id", "field_name").agg(
        count("*").alias("row_count"),
        count("cell").alias("non_null_count"),
        count_if(col("parses") & ~col("is_percent")).alias("number_count"),
        count_if("parses").alias("parsed_count"),
        (count_if("is_percent") > 0).alias("has_percent"),
    )


def majority_rule() -> Column:
    """Infer ``number`` if at least half the non-null cells parse. Placeholders such as ``-`` count as failures."""
    return when(expr(_IS_MAJORITY_NUMERIC), "number").otherwise("text")


def cautious_rule() -> Column:
    """Infer ``percent`` if any cell is a percentage, otherwise ``number`` only if every non-null cell is a number."""
    is_all_numbers = col("number_count") == col("non_null_count")
    return (
        when(col("has_percent"), "percent")
        .when(is_all_numbers, "number")
        .otherwise("text")
    )


def with_inferred_types(merged_df: DataFrame, rule: Callable[[], Column]) -> DataFrame:
    """Add a ``types`` column that maps each field of the row's screen to the type inferred by ``rule``."""
    materialized_df = materialize(merged_df)
    type_map = map_from_entries(collect_list(struct("field_name", rule())))
    screen_types_df = (
        profile_fields(materialized_df)
        .groupBy("screen_id")
        .agg(type_map.alias("types"))
    )
    return skew_aware_join(materialized_df, screen_types_df, ["screen_id"], "left")


def infer_majority_types(views: MaterializedViews) -> DataFrame:
    """Return each screen's ``layout``, with ``typed_as`` inferred by the majority rule, and ``most_rows``.

    ``most_rows`` is an upper bound on the screen's merged row count. The views are not actually merged: each cell is
    weighted by the number of merged rows it would appear in.
    """
    cells_df = views.tallied_cells(is_number_cell).withColumnRenamed("kind", "parses")
    view_counts_df = cells_df.groupBy("screen_id", "field", "view_no").agg(
        expr("min(place) AS place"),
        expr("sum(weight) AS row_count"),
        expr("sum(if(parses IS NULL, 0, weight)) AS non_null_count"),
        expr("sum(if(parses, weight, 0)) AS parsed_count"),
    )
    field_types_df = view_counts_df.groupBy("screen_id", "field").agg(
        expr("min(place) AS place"),
        expr(
            f"if(min_by({_IS_MAJORITY_NUMERIC}, place), 'number', 'text') AS typed_as"
        ),
        expr("sum(row_count) AS row_count"),
    )
    return field_types_df.groupBy("screen_id").agg(
        field_layout_agg("typed_as").alias("layout"),
        expr("max(row_count) AS most_rows"),
    )


def parse_numeric_cell(cell: Column, field_type: Column) -> Column:
    """Parse a numeric field's cell as an unscaled number. Return null for text fields and unparseable cells."""
    percentage = parse_number(replace(cell, lit("%")))
    return when(field_type.isin("number", "factor"), parse_cell(cell)).when(
        field_type == "percent", percentage
    )


def explode_typed_cells(typed_df: DataFrame) -> DataFrame:
    """Explode ``with_inferred_types`` output into cells with ``typed_as`` and either ``num_value`` or ``text_value``."""
    cells_df = explode_cells(typed_df).withColumn(
        "typed_as", col("types")[col("field_name")]
    )
    return cells_df.select("*", *_value_columns(col("cell"), col("typed_as"))).drop(
        "types", "cell"
    )


def typed_fields() -> Column:
    """Map each field of a ``with_inferred_types`` row to a struct of ``typed_as``, ``num_value`` and ``text_value``."""

    def to_typed_struct(field: Column, cell: Column) -> Column:
        return struct(
            col("types")[field].alias("typed_as"),
            *_value_columns(cell, col("types")[field]),
        )

    return transform_values("cells", to_typed_struct)


def _value_columns(cell: Column, field_type: Column) -> list[Column]:
    return [
        parse_numeric_cell(cell, field_type).alias("num_value"),
        when(field_type == "text", cell).alias("text_value"),
    ]


def to_wide_table(screen_df: DataFrame) -> DataFrame:
    """Pivot a single screen to one column per field. Fields that ``types``, if present, marks numeric become doubles."""
    fields = collect_column_names(screen_df.select(explode(map_keys("cells"))))
    first_row = (
        screen_df.select("types").first() if "types" in screen_df.columns else None
    )
    types = first_row["types"] if first_row else {}

    passthrough_cols = screen_df.drop("screen_id", "cells", "types").columns
    if types:
        numeric_values = transform_values(
            "cells", lambda field, cell: parse_numeric_cell(cell, col("types")[field])
        )
        screen_df = screen_df.withColumn("_numbers", evaluate_once(numeric_values))

    def field_column(field: str) -> Column:
        return col("cells" if types.get(field, "text") == "text" else "_numbers")[field]

    return screen_df.select(
        *passthrough_cols,
        *(
            field_column(field).alias(name)
            for name, field in resolve_name_collisions(fields, passthrough_cols).items()
        ),
    )
