"""Jobs that build company profiles, statistics, identity groups and source coverage."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from marketloom.functions.json_text import document, is_object
from marketloom.functions.text import empty_to_null
from marketloom.models.naive_bayes import predict_leave_one_out
from marketloom.operators.bars import get_latest_closes
from marketloom.operators.identity import identity_groups
from marketloom.operators.records import filter_by_tickers, upper_tickers
from marketloom.operators.valuation import with_all_valuations
from marketloom.plans.summaries import summary_metrics_wide
from marketloom.plans.valuations import assemble_valuation_inputs
from marketloom.runtime import materialize
from marketloom.sinks.tables import publish, publish_documents
from marketloom.sources import info_payloads
from marketloom.sources.price_bars import current_bars
from marketloom.sources.summary_pages import block_reason
from marketloom.sources.tables import read_bodies, read_table


def company_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Extract the 23 slowly changing keys of each company's latest info payload into a typed profile.

    If ``tickers`` is given, only their payloads are read. Writes ``company_profiles`` and ``unreadable_info_payloads``.
    """
    profiles_df = info_payloads.profiles(
        _load_current_info(spark, data_dir, output_dir, tickers)
    )
    return publish(profiles_df, output_dir, "company_profiles")


def company_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Extract the non-profile keys of each company's latest info payload as typed statistics, one row per key.

    If ``tickers`` is given, only their payloads are read. Writes ``company_statistics`` and
    ``unreadable_info_payloads``.
    """
    statistics_df = info_payloads.statistics(
        _load_current_info(spark, data_dir, output_dir, tickers)
    )
    return publish(statistics_df, output_dir, "company_statistics")


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tickers of the same company across renames and re-registrations, so its history can be joined."""
    return identity_groups(
        info_payloads.extract_registrations(
            read_bodies(spark, data_dir, "info_payloads")
        )
    )


def sector_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's sector from its business description, to impute missing sector keys.

    Predictions are leave-one-out, so agreement with the known keys measures out-of-sample accuracy.
    """
    info_df = info_payloads.current_info(
        upper_tickers(read_bodies(spark, data_dir, "info_payloads"))
    )
    profiles_df = info_df.select(
        "ticker",
        *map(info_payloads.profile_field, ("long_business_summary", "sector_key"))
    )
    descriptions_df = materialize(profiles_df).filter(
        col("long_business_summary") != ""
    )
    labelled_df = descriptions_df.withColumn(
        "known_sector_key", empty_to_null(col("sector_key"))
    )
    return predict_leave_one_out(
        labelled_df,
        "ticker",
        "long_business_summary",
        "known_sector_key",
        "predicted_sector_key",
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's sources and the last successful fetch from each, for planning future fetches.

    Tickers with blocked pages or unreadable payloads are included, but those fetches do not count as successful.
    """
    source_specs: dict[str, tuple[str, Column]] = {
        "summary_at": ("summary_pages", block_reason().isNull()),
        "info_at": ("info_payloads", is_object(col("body"))),
        "statements_at": ("statement_lines", lit(True)),
        "prices_at": ("price_bars", lit(True)),
    }
    source_dfs = [
        read_table(spark, data_dir, "companies").select(
            "ticker", lit(1).alias("listing")
        )
    ]
    for column, (table, is_successful) in source_specs.items():
        successful_fetch_at = when(is_successful, col("fetched_at")).alias(column)
        source_dfs.append(
            read_table(spark, data_dir, table).select("ticker", successful_fetch_at)
        )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )
    coverage_df = (
        upper_tickers(combined_df.filter(col("ticker").isNotNull()))
        .groupBy("ticker")
        .agg(
            count("listing").alias("listing_count"),
            *(F.max(column).alias(column) for column in source_specs)
        )
    )
    return coverage_df.withColumn(
        "source_count",
        sum(col(column).isNotNull().cast("int") for column in source_specs),
    )


def company_dossier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one research record per company with its profile, valuations, summary metrics and latest close.

    Writes ``company_dossiers``, one JSON document per company.
    """
    profile_cols = ("long_name", "sector", "industry", "country")
    metric_cols = ("moat_score", "price_to_fair_value")
    valuations_df = with_all_valuations(
        assemble_valuation_inputs(spark, data_dir, profile_cols), ["ticker"]
    )
    dossiers_df = (
        valuations_df.select(
            "ticker", *profile_cols, "total_rank", "graham_number", "peter_lynch_value"
        )
        .join(
            summary_metrics_wide(spark, data_dir, metric_cols).select(
                "ticker", *metric_cols
            ),
            "ticker",
            "left",
        )
        .join(
            get_latest_closes(current_bars(read_table(spark, data_dir, "price_bars"))),
            "ticker",
            "left",
        )
    )
    if output_dir:
        dossiers_df = materialize(dossiers_df)
        json_document = document(
            **{column: col(column) for column in dossiers_df.columns}
        )
        publish_documents(
            dossiers_df.select(json_document.alias("document")),
            output_dir,
            "company_dossiers",
        )
    return dossiers_df


def _load_current_info(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    tickers: Sequence[str] | None,
) -> DataFrame:
    payloads_df = filter_by_tickers(
        read_bodies(spark, data_dir, "info_payloads"), tickers
    )
    if output_dir:
        publish(
            info_payloads.unreadable_payloads(payloads_df),
            output_dir,
            "unreadable_info_payloads",
        )
    return info_payloads.current_info(payloads_df)
