"""Jobs for the screener's full-market text export."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, map_filter

from marketloom.operators import field_types
from marketloom.operators.screening import (
    SCORING_FACTORS,
    score_screens,
    drop_excluded_sectors,
)
from marketloom.operators.views import MERGED_KEY, merge_view_rows, rows_without_ticker
from marketloom.runtime import materialize
from marketloom.sinks.tables import publish
from marketloom.sources.tables import read_whole_table
from marketloom.sources.view_export import extract_export_view_rows


def merge_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise the headers of the four exported views and merge them by ticker, returning one row per cell.

    Writes ``merged_views``, with one column per field, and ``view_rows_without_ticker``.
    """
    view_rows = _read_view_rows(spark, data_dir)
    merged = merge_view_rows(view_rows)
    if output_dir:
        rejected_rows = (
            rows_without_ticker(view_rows)
            .drop("screen_id")
            .withColumnRenamed("row_no", "row_id")
        )
        publish(rejected_rows, output_dir, "view_rows_without_ticker")
        publish(field_types.to_wide_table(merged), output_dir, "merged_views")
    return field_types.explode_cells(merged).drop("screen_id")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty and numeric cells of each merged field, for type inference."""
    return field_types.profile_fields(
        merge_view_rows(_read_view_rows(spark, data_dir))
    ).drop("screen_id")


def coerce_numeric_majority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer field types by majority: a field is cast to numeric if at least half of its non-empty cells parse.

    Writes ``market_typed_by_majority``, with one column per field.
    """
    cells = _build_typed_cells(
        spark,
        data_dir,
        field_types.majority_rule,
        output_dir,
        "market_typed_by_majority",
    )
    return cells.withColumn("typed_as", col("typed_as") != "text").withColumnRenamed(
        "typed_as", "is_numeric"
    )


def coerce_percent_and_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer field types strictly: cast percent fields, and cast other fields only if every cell is numeric.

    Writes ``market_typed_cautiously``, with one column per field.
    """
    return _build_typed_cells(
        spark,
        data_dir,
        field_types.cautious_rule,
        output_dir,
        "market_typed_cautiously",
    )


def ranked_market(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factors: Mapping[str, str] = SCORING_FACTORS,
) -> DataFrame:
    """Score the full market export as a single screen, excluding financials and utilities.

    Writes ``ranked_market``: the scores followed by all other merged fields, cast using strict type inference.
    """
    merged = merge_view_rows(_read_view_rows(spark, data_dir))
    scored = score_screens(merged, factors)
    if output_dir:
        other_cells = map_filter(
            "cells", lambda field, _: ~field.isin("sector", "industry", *factors)
        )
        filtered = drop_excluded_sectors(merged).withColumn("cells", other_cells)
        typed = field_types.with_inferred_types(filtered, field_types.cautious_rule)
        publish(
            field_types.to_wide_table(
                materialize(scored.join(typed, list(MERGED_KEY)))
            ),
            output_dir,
            "ranked_market",
        )
    return scored.drop("screen_id")


def _read_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_export_view_rows(read_whole_table(spark, data_dir, "view_rows"))


def _build_typed_cells(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[], Column],
    output_dir: str | None,
    table: str,
) -> DataFrame:
    typed = field_types.with_inferred_types(
        merge_view_rows(_read_view_rows(spark, data_dir)), rule
    )
    if output_dir:
        publish(field_types.to_wide_table(typed), output_dir, table)
    return field_types.explode_typed_cells(typed).drop("screen_id")
