"""Catalog of configured display names for economic series (kind ``macro``) and instruments (kind ``market``)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketloom.operators.reshape import create_literal_df


def build_custom_catalog(
    spark: SparkSession, codes_by_kind: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Build a custom catalog from a mapping of display names to source codes for each kind."""
    entries = [
        (name, kind, code)
        for kind, codes in codes_by_kind.items()
        for name, code in codes.items()
    ]
    if len({name for name, *_ in entries}) < len(entries):
        raise ValueError(
            "a display name cannot stand for both a series and an instrument"
        )
    return create_literal_df(
        spark, entries, "display_name string, source_kind string, source_code string"
    )


def filter_entries_by_kind(catalog: DataFrame, kind: str) -> DataFrame:
    """Return the catalog entries of the given kind."""
    return catalog.filter(col("source_kind") == kind)


def default_entries(catalog: DataFrame, kind: str) -> DataFrame:
    """Return the default entries of the given kind, used when the caller specifies none."""
    return filter_entries_by_kind(catalog, kind).filter("is_default")


def resolve_source_codes(
    catalog: DataFrame, kind: str, display_names: Mapping[str, str]
) -> dict[str, str | None]:
    """Map each column to the source code of its display name, or to None if the catalog has no such entry."""
    entries = filter_entries_by_kind(catalog, kind).filter(
        col("display_name").isin(list(display_names.values()))
    )
    codes = dict(entries.select("display_name", "source_code").collect())
    return {column: codes.get(name) for column, name in display_names.items()}


def default_codes(catalog: DataFrame, kind: str) -> dict[str, str | None]:
    """Return the source codes of the default entries of the given kind, keyed by display name."""
    codes = dict(
        default_entries(catalog, kind).select("display_name", "source_code").collect()
    )
    return {name: codes[name] for name in sorted(codes)}
