"""Financial strength (Piotroski 2000), distress (Altman 1968) and earnings manipulation (Beneish 1999).

The scores use the same ratios as ``period_ratios``. Statements often have missing line items, so each score is computed
from the available data and reports its coverage and which ratios were replaced by proxies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    datediff,
    lag,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from marketloom.functions.numbers import finite_or_null, is_finite, safe_ratio
from marketloom.operators.records import get_latest_records
from marketloom.operators.statements import period_figures, ratio_columns

# Fallback line items, used when the inputs of the published formulas are not reported.
_PROXY_ITEMS = {
    "income": ("ebitda",),
    "balance_sheet": ("stockholders_equity", "total_debt"),
}

# A period counts as the prior year if it ended within this range of days before the current one.
_PRIOR_YEAR_DAYS = (300, 430)

# Published Z-score weights and grey zone thresholds.
Z_WEIGHTS = {
    "working_to_assets": 1.2,
    "retained_to_assets": 1.4,
    "ebit_to_assets": 3.3,
    "solvency": 0.6,
    "asset_turnover": 1.0,
}
Z_DISTRESS, Z_SAFE = 1.81, 2.99

# Published M-score weights for the year-over-year indexes, plus the intercept, accruals weight and flag threshold.
M_WEIGHTS = {
    "receivables_to_sales": 0.92,
    "gross_margin": 0.528,
    "soft_assets": 0.404,
    "revenue": 0.892,
    "depreciation_rate": 0.115,
    "overhead_to_sales": -0.172,
    "leverage": -0.327,
}
M_INTERCEPT = -4.84
M_ACCRUALS_WEIGHT = 4.679
M_SUSPECT = -1.78
_INVERTED_M_RATIOS = ("gross_margin", "depreciation_rate")


def quality_scores(line_items: DataFrame, market_caps: DataFrame) -> DataFrame:
    """Score each company's latest year that has both assets and revenue, using its current statement ``line_items``.

    ``f_score`` counts the signals that passed out of the ``f_signal_count`` that could be evaluated. ``z_basis`` shows
    whether the Z-score uses ``retained_earnings`` or falls back to ``equity``; the published zones apply only to the
    former. An M-score index that cannot be computed defaults to 1 (no change), and ``m_index_count`` reports how many
    of the seven were computed.

    ``stand_ins`` lists the ratios replaced by proxies. A proxy is used only when the primary ratio is missing in either
    year, and is then applied to both years so that a change of basis is never mistaken for a real change.
    """
    annual = period_figures(line_items.filter(is_finite("amount")), _PROXY_ITEMS)
    annual = annual.filter((col("total_assets") > 0) & col("total_revenue").isNotNull())
    ratios = struct(
        _as_struct(_primary_ratios()).alias("real"),
        _as_struct(_proxy_ratios()).alias("rough"),
    )
    annual = annual.join(market_caps, "ticker", "left").select(
        "ticker", "period_end", ratios.alias("now")
    )

    window = Window.partitionBy("ticker").orderBy("period_end")
    has_prior_year = datediff("period_end", lag("period_end").over(window)).between(
        *_PRIOR_YEAR_DAYS
    )
    year_pairs = annual.withColumn(
        "before", when(has_prior_year, lag("now").over(window))
    )

    current, prior = col("now"), col("before")
    signals = _f_score_signals(current, prior)
    indexes = _m_score_indexes(current, prior)
    m_score = M_INTERCEPT + M_ACCRUALS_WEIGHT * current["accruals"]
    m_score += sum(
        M_WEIGHTS[name] * coalesce(index, lit(1.0)) for name, index in indexes.items()
    )
    uses_equity_proxy = array_contains("stand_ins", "retained_to_assets")
    scored = _align_ratio_basis(
        get_latest_records(year_pairs, ["ticker"], ["period_end"])
    ).select(
        "ticker",
        "period_end",
        sum(zeroifnull(signal.cast("int")) for signal in signals).alias("f_score"),
        size(array_compact(array(*signals))).alias("f_signal_count"),
        finite_or_null(
            sum(weight * current[name] for name, weight in Z_WEIGHTS.items())
        ).alias("z_score"),
        when(uses_equity_proxy, "equity")
        .otherwise("retained_earnings")
        .alias("z_basis"),
        when(prior.isNotNull(), m_score).alias("m_score"),
        size(array_compact(array(*indexes.values()))).alias("m_index_count"),
        array_join("stand_ins", ",").alias("stand_ins"),
    )
    z_score = col("z_score")
    zone = (
        when(z_score < Z_DISTRESS, "distress")
        .when(z_score <= Z_SAFE, "grey")
        .when(z_score > Z_SAFE, "safe")
    )
    return scored.withColumns(
        {
            "z_basis": when(z_score.isNotNull(), col("z_basis")),
            "z_zone": when(col("z_basis") == "retained_earnings", zone),
            "is_suspect": col("m_score") > M_SUSPECT,
        }
    )


def _as_struct(columns: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in columns.items()))


def _primary_ratios() -> dict[str, Column]:
    solvency = safe_ratio(col("market_cap"), col("total_liabilities"))
    size_metrics = {
        "revenue": col("total_revenue"),
        "shares": col("ordinary_shares_number"),
    }
    return {**ratio_columns(), **size_metrics, "solvency": solvency}


def _proxy_ratios() -> dict[str, Column]:
    assets = col("total_assets")
    current_assets = col("current_assets")
    depreciation = col("ebitda") - col("ebit")
    return {
        "current_ratio": safe_ratio(
            current_assets, current_assets - col("working_capital")
        ),
        "debt_to_assets": safe_ratio(col("total_debt"), assets),
        "depreciation_rate": safe_ratio(depreciation, depreciation + col("net_ppe")),
        "leverage": safe_ratio(col("total_liabilities"), assets),
        "retained_to_assets": safe_ratio(col("stockholders_equity"), assets),
    }


def _align_ratio_basis(year_pairs: DataFrame) -> DataFrame:
    """Select the primary (``real``) or proxy (``rough``) form of each ratio, using the same basis for both years."""

    def is_available(basis: str, name: str) -> Column:
        needs_prior = col("before").isNotNull() & lit(name not in Z_WEIGHTS)
        return col("now")[basis][name].isNotNull() & (
            ~needs_prior | col("before")[basis][name].isNotNull()
        )

    use_proxy = {
        name: ~is_available("real", name) & is_available("rough", name)
        for name in _proxy_ratios()
    }

    def resolve_ratios(year: Column) -> Column:
        ratios = year["real"]
        for name, condition in use_proxy.items():
            ratios = ratios.withField(
                name, when(condition, year["rough"][name]).otherwise(year["real"][name])
            )
        return ratios

    proxy_names = array_compact(
        array(*(when(condition, name) for name, condition in use_proxy.items()))
    )
    return year_pairs.withColumns(
        {
            "now": resolve_ratios(col("now")),
            "before": resolve_ratios(col("before")),
            "stand_ins": proxy_names,
        }
    )


def _f_score_signals(current: Column, prior: Column) -> list[Column]:
    return [
        current["roa"] > 0,
        current["cash_roa"] > 0,
        current["accruals"] < 0,
        current["debt_to_assets"] < prior["debt_to_assets"],
        current["shares"] <= prior["shares"],
        *(
            current[ratio] > prior[ratio]
            for ratio in ("roa", "current_ratio", "gross_margin", "asset_turnover")
        ),
    ]


def _m_score_indexes(current: Column, prior: Column) -> dict[str, Column]:
    indexes = {}
    for name in M_WEIGHTS:
        numerator, denominator = (
            (prior, current) if name in _INVERTED_M_RATIOS else (current, prior)
        )
        indexes[name] = when(
            numerator[name] > 0, safe_ratio(numerator[name], denominator[name])
        )
    return indexes
