"""Peer comparisons of company factors: ranks, percentiles, quantiles and group medians."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from marketloom.functions.arrays import constant_array, bisect_right
from marketloom.functions.numbers import finite_or_null, is_finite, nan_to_null
from marketloom.operators.ordering import RankSpec, exact_medians, with_average_ranks

QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# Quantile sketches have a rank error of at most 1/2000 of the row count.
_SKETCH_ACCURACY = 2000
# Percentiles are quantised to steps of 1/255. Including the sketch error, they are accurate to within half a percent.
_PERCENTILE_STEPS = 255


def filter_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which all of ``columns`` are finite."""
    for column in columns:
        df = df.filter(is_finite(column))
    return df


def rank_factors(
    companies: DataFrame, descending: Sequence[str], ascending: Sequence[str]
) -> DataFrame:
    """Return one row per company and factor, with its market, sector and industry ranks."""
    id_cols = ["company_id", "ticker", "sector_key", "industry"]
    value = nan_to_null("factor_value")
    long_df = companies.unpivot(
        id_cols, [*descending, *ascending], "factor", "factor_value"
    ).withColumns(
        {
            "factor_value": value,
            "badness": when(col("factor").isin(*descending), -value).otherwise(value),
        }
    )
    rank_specs = {
        "market_rank": RankSpec("badness"),
        "sector_rank": RankSpec("badness", group="sector_key"),
        "industry_rank": RankSpec("badness", group="industry"),
    }
    ranked = with_average_ranks(
        long_df, ["company_id", "factor"], rank_specs, ["factor"]
    )
    return ranked.select("company_id", "factor", "ticker", "factor_value", *rank_specs)


def sketch_quantiles(
    df: DataFrame, group_cols: Sequence[str], factors: Sequence[str]
) -> DataFrame:
    """Estimate the ``QUANTILES`` of each factor's finite values per group, using mergeable sketches."""
    values = df.unpivot(list(group_cols), list(factors), "factor", "value").filter(
        is_finite("value")
    )
    estimates = percentile_approx("value", list(QUANTILES.values()), _SKETCH_ACCURACY)
    return values.groupBy(*group_cols, "factor").agg(
        count("*").alias("value_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def with_approx_percentiles(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add approximate percentile ranks: the fraction of rows whose value is at or below the current row's.

    ``columns`` maps each output column to its source column. One pass sketches the cut points and a second
    binary-searches them for each value, so the rows are never shuffled.
    """
    probabilities = constant_array(
        [(step + 0.5) / _PERCENTILE_STEPS for step in range(_PERCENTILE_STEPS)],
        "double",
    )
    cut_points = df.agg(
        *(
            percentile_approx(source, probabilities, _SKETCH_ACCURACY)
            for source in columns.values()
        )
    ).first()
    percentiles = {}
    for (name, source), points in zip(columns.items(), cut_points):
        bin_index = bisect_right(
            constant_array(points or (), "double"), _PERCENTILE_STEPS, col(source)
        )
        percentiles[name] = when(col(source).isNotNull(), bin_index / _PERCENTILE_STEPS)
    return df.withColumns(percentiles)


def compute_group_medians(companies: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Compute the size and exact factor medians of each industry, sector and the market, ignoring non-finite values."""
    null_string = lit(None).cast("string")
    levels = [
        struct(
            lit(level).alias("group_level"),
            sector.alias("sector"),
            industry.alias("industry"),
        )
        for level, sector, industry in (
            ("industry", col("sector"), col("industry")),
            ("sector", col("sector"), null_string),
            ("market", null_string, null_string),
        )
    ]
    group_cols = ["group_level", "sector", "industry"]
    members = companies.select(
        inline(array(*levels)),
        *(finite_or_null(col(name)).alias(name) for name in ("market_cap", *factors)),
    )
    values = members.unpivot(group_cols, list(factors), "factor", "value")
    medians = exact_medians(values, [*group_cols, "factor"], "value", "median")
    sizes = members.select(*group_cols, lit(1).alias("listings"), "market_cap")
    # Always emit the market-level row, even when there are no companies.
    market_row = companies.sparkSession.range(1).select(
        inline(array(levels[-1])), lit(0).alias("listings")
    )
    combined = sizes.unionByName(medians, allowMissingColumns=True).unionByName(
        market_row, allowMissingColumns=True
    )
    return combined.groupBy(*group_cols).agg(
        F.sum("listings").alias("company_count"),
        F.sum("market_cap").alias("total_market_cap"),
        *(
            F.max(when(col("factor") == name, col("median"))).alias(f"median_{name}")
            for name in factors
        ),
    )
