"""Market snapshot analysis: changes in rankings and screen membership, and forward returns.

After deduplication there is one row per ticker and snapshot date, which bounds the size of every per-ticker window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    date_add,
    floor,
    get,
    inline,
    lag,
    lead,
    lit,
    median,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from marketloom.functions.numbers import correlation, nan_to_null, positive_or_null
from marketloom.operators import filters
from marketloom.operators.ordering import (
    RankSpec,
    exact_medians,
    with_average_ranks,
    with_running_total,
)
from marketloom.operators.records import get_latest_records, upper_tickers
from marketloom.operators.valuation import price_ratios, rank_by_magic_formula

SNAPSHOT_KEY = ("ticker", "snapshot_date")
SNAPSHOT_VERSION = ("fetched_at", "snapshot_id")


def deduplicate_snapshots(history: DataFrame) -> DataFrame:
    """Return the latest record for each uppercased ticker and snapshot date."""
    return get_latest_records(upper_tickers(history), SNAPSHOT_KEY, SNAPSHOT_VERSION)


def _ticker_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("snapshot_date")


def _with_adjacent_snapshot_dates(history: DataFrame) -> DataFrame:
    """Deduplicate snapshots and add the table-wide ``previous_snapshot`` and ``next_snapshot`` dates."""
    dates = history.agg(sort_array(collect_set("snapshot_date")).alias("dates"))
    calendar = dates.select(
        "dates", posexplode("dates").alias("index", "snapshot_date")
    ).select(
        "snapshot_date",
        get("dates", col("index") - 1).alias("previous_snapshot"),
        get("dates", col("index") + 1).alias("next_snapshot"),
    )
    # The calendar has at most one row per day, so it is safe to broadcast.
    return deduplicate_snapshots(history).join(broadcast(calendar), "snapshot_date")


def _next_snapshot_value(value: Column) -> Column:
    is_listed = lead("snapshot_date").over(_ticker_window()) == col("next_snapshot")
    return when(is_listed, lead(value).over(_ticker_window()))


def _previous_snapshot_value(value: Column) -> Column:
    was_listed = lag("snapshot_date").over(_ticker_window()) == col("previous_snapshot")
    return when(was_listed, lag(value).over(_ticker_window()))


def with_forward_returns(history: DataFrame) -> DataFrame:
    """Add the ``forward_return`` to the next snapshot where both prices are positive, and drop the last date."""
    price = positive_or_null(col("current_price"))
    returns = _with_adjacent_snapshot_dates(history).withColumn(
        "forward_return", _next_snapshot_value(price) / price - 1
    )
    return returns.filter(col("next_snapshot").isNotNull())


def rank_movements(history: DataFrame) -> DataFrame:
    """Compare each snapshot's magic formula total rank with that of the ticker's previous ranked snapshot."""
    ranked = rank_by_magic_formula(
        deduplicate_snapshots(history), SNAPSHOT_KEY, within=["snapshot_date"]
    )
    previous_rank = lag("total_rank").over(_ticker_window())
    return ranked.select(
        *SNAPSHOT_KEY,
        "total_rank",
        "total_sector_rank",
        lag("snapshot_date").over(_ticker_window()).alias("previous_date"),
        previous_rank.alias("previous_total_rank"),
        (col("total_rank") - previous_rank).alias("rank_change"),
    )


def decile_returns(history: DataFrame) -> DataFrame:
    """Aggregate forward returns by snapshot date and magic formula decile, where decile 1 ranks best."""
    partition_cols = ["snapshot_date"]
    ranked = rank_by_magic_formula(
        with_forward_returns(history),
        SNAPSHOT_KEY,
        partition_cols,
        keep=["forward_return"],
    )
    ranked = ranked.filter(col("total_rank").isNotNull()).select(
        *SNAPSHOT_KEY, "total_rank", "forward_return"
    )
    numbered = with_running_total(
        ranked,
        lit(1),
        ["total_rank", "ticker"],
        partition_cols,
        "position",
        "market_size",
    )
    decile = floor(10 * (col("position") - 1) / col("market_size")) + 1
    members = numbered.withColumn("decile", decile.cast("int"))

    group_cols = [*partition_cols, "decile"]
    stats = members.groupBy(*group_cols).agg(
        count("*").alias("member_count"),
        count("forward_return").alias("priced_count"),
        avg("forward_return").alias("mean_return"),
    )
    return stats.join(
        exact_medians(members, group_cols, "forward_return", "median_return"),
        group_cols,
        "left",
    )


def rank_correlations(history: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Compute each factor's Spearman correlation with the forward return per date, over tickers that have both."""
    returns = with_forward_returns(history).filter(col("forward_return").isNotNull())
    pairs = returns.unpivot(
        [*SNAPSHOT_KEY, "forward_return"], list(factors), "factor", "value"
    )
    group_cols = ["snapshot_date", "factor"]
    rank_specs = {
        "factor_rank": RankSpec("value"),
        "return_rank": RankSpec("forward_return"),
    }
    ranked = with_average_ranks(
        pairs.filter(nan_to_null("value").isNotNull()),
        ["ticker", *group_cols],
        rank_specs,
        group_cols,
    )
    return ranked.groupBy(*group_cols).agg(
        count("*").alias("pair_count"),
        correlation(*rank_specs).alias("rank_correlation"),
    )


def membership_changes(
    history: DataFrame, presets: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Return the tickers that entered or left each preset screen. A ticker absent on a date counts as a non-member.

    Each member row is compared with both adjacent snapshots, so a ticker that disappears is reported as leaving
    without needing a row for every date.
    """
    events = []
    for preset, filter_codes in presets.items():
        is_member = filters.passes(filter_codes)
        for movement, is_adjacent_member, adjacent_date_col, event_date_col in (
            (
                "entered",
                _previous_snapshot_value(is_member),
                "previous_snapshot",
                "snapshot_date",
            ),
            ("left", _next_snapshot_value(is_member), "next_snapshot", "next_snapshot"),
        ):
            has_changed = (
                is_member
                & col(adjacent_date_col).isNotNull()
                & ~is_adjacent_member.eqNullSafe(True)
            )
            event = struct(
                lit(preset).alias("preset"),
                col(event_date_col).alias("snapshot_date"),
                "ticker",
                lit(movement).alias("movement"),
                is_adjacent_member.isNotNull().alias("listed_both"),
            )
            events.append(when(has_changed, event))
    return (
        _with_adjacent_snapshot_dates(history)
        .select(array(*events).alias("moves"))
        .select(inline(array_compact("moves")))
    )


def fair_values(history: DataFrame) -> DataFrame:
    """Return each ticker's latest ``snapshot_date`` and ``current_price``, and a fair value from its past multiples.

    P/E, P/B and P/FCF each yield an estimate if positive on the latest date and at least one earlier date, using the
    median over those earlier dates. ``fair_value`` is the mean of the ``estimate_count`` estimates.
    """
    snapshot_date = col("snapshot_date")
    price = positive_or_null(col("current_price"))
    is_latest = col("is_latest")
    price_multiples = [
        price / positive_or_null(col(metric))
        for metric in ("trailing_eps", "book_value")
    ]

    def latest_value(value: Column) -> Column:
        return F.max(when(is_latest, value))

    estimates = (
        try_divide(
            latest_value(price) * median(when(~is_latest, multiple)),
            latest_value(multiple),
        )
        for multiple in (*price_multiples, positive_or_null(col("p_fcf")))
    )
    flagged = deduplicate_snapshots(history).withColumn(
        "is_latest",
        snapshot_date == F.max(snapshot_date).over(Window.partitionBy("ticker")),
    )
    per_ticker = flagged.groupBy("ticker").agg(
        F.max(snapshot_date).alias("snapshot_date"),
        latest_value(price).alias("current_price"),
        array_compact(array(*estimates)).alias("estimates"),
    )
    mean = try_divide(
        aggregate("estimates", lit(0.0), lambda acc, x: acc + x), size("estimates")
    )
    valuations = per_ticker.withColumns(
        {"estimate_count": size("estimates"), "fair_value": nan_to_null(mean)}
    )
    return valuations.drop("estimates")


def daily_price_ratios(daily_bars: DataFrame, history: DataFrame) -> DataFrame:
    """Express each close as a multiple of the Graham number and Lynch value, from fundamentals fetched before that day.

    Fundamentals are first reduced to the latest snapshot version per ticker and fetch date, then forward-filled.
    """
    fundamentals = struct(
        "snapshot_date",
        *SNAPSHOT_VERSION,
        "trailing_eps",
        "book_value",
        "earnings_growth",
    )
    updates = (
        upper_tickers(history)
        .groupBy(
            "ticker", date_add(col("fetched_at").cast("date"), 1).alias("bar_date")
        )
        .agg(F.max(fundamentals).alias("figures"))
    )
    closes = daily_bars.select(
        "ticker", "bar_date", col("close_price").alias("current_price")
    )
    latest_fundamentals = F.max("figures").over(
        Window.partitionBy("ticker").orderBy("bar_date")
    )
    return (
        closes.unionByName(updates, allowMissingColumns=True)
        .withColumn("known", latest_fundamentals)
        .filter(col("current_price").isNotNull() & col("known").isNotNull())
        .select("ticker", "bar_date", "current_price", "known.*")
        .withColumns(price_ratios())
        .select(
            "ticker",
            "bar_date",
            "snapshot_date",
            col("current_price").alias("close_price"),
            *price_ratios(),
        )
    )
