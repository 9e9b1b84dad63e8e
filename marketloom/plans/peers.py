"""Jobs that compare companies with their market, sector and industry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, log, try_divide

from marketloom.functions.numbers import positive_or_null
from marketloom.models.clipping import clip_outliers
from marketloom.models.clusters import assign_style_clusters
from marketloom.models.effects import with_fixed_effect_residuals
from marketloom.models.regression import with_fitted_values
from marketloom.operators.factors import (
    compute_group_medians,
    rank_factors,
    filter_finite,
)
from marketloom.operators.neighbours import nearest_neighbours
from marketloom.operators.ordering import RankSpec, with_average_ranks
from marketloom.runtime import materialize
from marketloom.sources.tables import read_table


def factor_ranks(
    spark: SparkSession,
    data_dir: str,
    descending: Sequence[str] = ("roa", "roe"),
    ascending: Sequence[str] = ("p_fcf", "debt_eq"),
) -> DataFrame:
    """Rank all companies on multiple factors: market-wide, within sector and within industry."""
    return rank_factors(_read_companies(spark, data_dir), descending, ascending)


def sector_industry_rollup(
    spark: SparkSession,
    data_dir: str,
    factors: Sequence[str] = ("roa", "p_fcf", "debt_eq"),
) -> DataFrame:
    """Roll up group sizes and factor medians by industry, sector and market, as benchmarks for screens."""
    return compute_group_medians(_read_companies(spark, data_dir), factors)


def nearest_peers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each company's ``count`` nearest neighbours in its industry, by size, profitability and debt ranks."""
    factors = ("market_cap", "roa", "debt_eq")
    companies = filter_finite(_read_companies(spark, data_dir), factors).dropna(
        subset="industry"
    )
    rank_specs = {f"{factor}_rank": RankSpec(factor) for factor in factors}
    factor_values = companies.select("company_id", "industry", *factors)
    ranked = with_average_ranks(
        factor_values, ["company_id"], rank_specs, within=["industry"]
    )
    peers = nearest_neighbours(
        materialize(ranked.drop(*factors)),
        "company_id",
        "industry",
        list(rank_specs),
        count,
    )
    return peers.toDF("company_id", "peer_no", "peer_company_id", "rank_distance")


def neutralized_roa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly remove industry and country fixed effects from return on assets, to compare companies across both."""
    companies = filter_finite(_read_companies(spark, data_dir), ["roa"]).select(
        "company_id", "industry", "country", "roa"
    )
    residuals = with_fixed_effect_residuals(
        companies.dropna(), "roa", "industry", "country", "neutral_roa"
    )
    return residuals.select(*companies.columns, "neutral_roa")


def clipped_industry_multiples(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute each industry's mean P/FCF multiple, iteratively removing outliers until none remain."""
    clipped = clip_outliers(
        _read_positive_p_fcf_companies(spark, data_dir).dropna(subset="industry"),
        "industry",
        "p_fcf",
        deviations,
    )
    return clipped.toDF(
        "industry",
        "company_count",
        "kept_count",
        "round_count",
        "mean_p_fcf",
        "min_p_fcf",
        "max_p_fcf",
    )


def fair_multiple_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a fair P/FCF multiple by regression on fundamentals; a ``relative_price`` below 1 means undervalued."""
    features = ("roa", "eps_past_5y", "debt_eq")
    companies = filter_finite(
        _read_positive_p_fcf_companies(spark, data_dir), features
    ).dropna(subset="sector_key")
    training_data = companies.withColumn("log_multiple", log("p_fcf"))
    fair_multiple = exp("fitted")
    return with_fitted_values(
        training_data, "log_multiple", features, "sector_key", "fitted"
    ).select(
        "company_id",
        "sector_key",
        "p_fcf",
        fair_multiple.alias("fair_p_fcf"),
        try_divide("p_fcf", fair_multiple).alias("relative_price"),
    )


def peer_clusters(
    spark: SparkSession, data_dir: str, cluster_count: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster all companies into ``cluster_count`` style groups by size, profitability, valuation and debt."""
    return assign_style_clusters(
        _read_companies(spark, data_dir),
        ("market_cap", "roa", "p_fcf", "debt_eq"),
        cluster_count,
        seed,
    )


def _read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "companies")


def _read_positive_p_fcf_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_companies(spark, data_dir).filter(
        positive_or_null(col("p_fcf")).isNotNull()
    )
