"""Jobs for macroeconomic series. Jobs that also need prices read the stored bars from ``store_dir`` when it is set."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_sub,
    desc,
    lit,
    unix_date,
    upper,
)

from marketloom.functions.conditions import is_in
from marketloom.functions.dates import DAYS_PER_YEAR, in_lookback_window, in_range
from marketloom.operators import series as series_steps
from marketloom.operators.bars import ohlc4
from marketloom.operators.joins import Facts
from marketloom.operators.panels import align_periods
from marketloom.operators.pruning import KeySet
from marketloom.operators.reshape import (
    collect_column_names,
    resolve_name_collisions,
    pivot_to_wide,
)
from marketloom.operators.series import LOOK_BACK_YEARS
from marketloom.plans.prices import price_history_weekly
from marketloom.runtime import materialize
from marketloom.settings import AS_OF, BENCHMARK
from marketloom.sinks.documents import macro_documents
from marketloom.sinks.tables import publish, publish_documents
from marketloom.sources.catalog import (
    default_codes,
    filter_entries_by_kind,
    build_custom_catalog,
    resolve_source_codes,
)
from marketloom.sources.macro_payloads import (
    get_latest_observations,
    parse_payloads,
    extract_observations,
    get_rejected_entries,
)
from marketloom.sources.price_history import read_prices
from marketloom.sources.tables import (
    read_bodies,
    read_whole_table,
    repartition_if_small,
)

# Maps each column of the standard panel to the display name of its series.
PANEL_COLUMNS = {
    "money_stock": "Broad Money Stock",
    "household_mood": "Household Mood Index",
    "factory_output": "Factory Output Index",
}


def resolve_macro_requests(
    requests: DataFrame, payloads: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the observations that match each request.

    Only payloads for the requested series are read. Dates outside a series' overall requested range are filtered early.
    """
    requested_series = materialize(
        series_steps.requested_series(requests, default_codes(catalog, "macro"))
    )
    date_ranges = Facts.store(
        series_steps.requested_date_ranges(requested_series), count("*")
    )
    requested_payloads = date_ranges.join(
        KeySet.of_facts(date_ranges, "series_id").narrow(payloads), ["series_id"]
    )
    in_requested_range = unix_date("obs_date").between(
        col("first_day"), col("last_day")
    )
    return series_steps.join_request_observations(
        requested_series,
        get_latest_observations(requested_payloads, in_requested_range),
    )


def macro_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    request_ids: Sequence[int] | None = None,
    series: Mapping[str, str] | None = None,
    look_back_years: int = LOOK_BACK_YEARS,
    as_of: date = AS_OF,
    latest_only: bool = False,
) -> DataFrame:
    """Return the observations for each saved request, for its full lookback window or the latest date only.

    ``request_ids`` limits the job to those requests. ``series`` maps display names to series ids (an empty map selects
    the catalog defaults); when set, it and the parameters after it form an ad hoc request with id 0, which runs instead.
    Writes ``macro_documents``, one per request, and unparseable entries to ``skipped_macro_entries``.
    """
    if series is not None:
        requests = series_steps.build_ad_hoc_request(
            spark, series, look_back_years, as_of, latest_only
        )
    else:
        requests = repartition_if_small(
            read_whole_table(spark, data_dir, "macro_requests")
        )
        requests = (
            requests
            if request_ids is None
            else requests.filter(is_in("request_id", request_ids))
        )
    payloads = _read_payloads(spark, data_dir)
    results = resolve_macro_requests(
        requests, payloads, read_whole_table(spark, data_dir, "series_catalog")
    )
    if output_dir:
        results = materialize(results)
        documents = macro_documents(
            series_steps.with_request_defaults(requests), results
        )
        if series is not None or request_ids is not None:
            payloads = KeySet.of(results, "series_id").select(payloads)
        publish(
            get_rejected_entries(parse_payloads(payloads)).distinct(),
            output_dir,
            "skipped_macro_entries",
        )
        publish_documents(documents, output_dir, "macro_documents")
    return results


def macro_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    series: Mapping[str, str] | None = None,
    look_back_years: int = LOOK_BACK_YEARS,
    as_of: date = AS_OF,
    latest_only: bool = False,
) -> DataFrame:
    """Align economic series on the union of their dates in a lookback window, leaving gaps null.

    ``series`` maps display names to series ids; an empty map selects the catalog defaults. If omitted, the three
    standard columns are returned. Writes ``macro_panel``, with display names as column names.
    """
    catalog = read_whole_table(spark, data_dir, "series_catalog")

    def build_panel(series_ids: Mapping[str, str | None]) -> DataFrame:
        payloads = _read_payloads(spark, data_dir).filter(
            col("series_id").isin(list(series_ids.values()))
        )
        recent = get_latest_observations(payloads).filter(
            in_lookback_window(col("obs_date"), as_of, look_back_years)
        )
        aligned = pivot_to_wide(
            recent, ["obs_date"], "series_id", "obs_value", series_ids
        )
        return aligned.orderBy(desc("obs_date")).limit(1) if latest_only else aligned

    if series is not None:
        return publish(
            build_panel(series or default_codes(catalog, "macro")),
            output_dir,
            "macro_panel",
        )
    if output_dir:
        publish(build_panel(default_codes(catalog, "macro")), output_dir, "macro_panel")
    return build_panel(resolve_source_codes(catalog, "macro", PANEL_COLUMNS))


def macro_latest_per_series(
    spark: SparkSession,
    data_dir: str,
    look_back_years: int = LOOK_BACK_YEARS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the latest value of each series in the lookback window, and show which series lag behind the others."""
    return series_steps.latest_per_series(
        get_latest_observations(_read_payloads(spark, data_dir)), as_of, look_back_years
    )


def macro_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period-over-period and year-over-year changes for every series, regardless of frequency."""
    return series_steps.period_and_year_changes(
        get_latest_observations(_read_payloads(spark, data_dir))
    )


def macro_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations that were revised between fetches, with their revision counts and old and new values."""
    return series_steps.find_revisions(_load_readings(spark, data_dir))


def macro_market_as_known(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = BENCHMARK,
    as_of: date = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Join two years of weekly benchmark bars to each series' latest point-in-time value, as known before the week."""
    weekly_bars = price_history_weekly(
        spark, data_dir, symbols=[benchmark], as_of=as_of, store_dir=store_dir
    )
    benchmark_weeks = materialize(
        weekly_bars.select("week_start", col("ohlc4").alias("benchmark_ohlc4"))
    )
    first_week, last_week = benchmark_weeks.agg(
        F.min("week_start"), F.max("week_start")
    ).first()
    point_in_time = series_steps.weekly_point_in_time_values(
        _load_readings(spark, data_dir), first_week or as_of, last_week or as_of
    )
    # Safe to broadcast: one ticker has at most 106 weekly rows in two years.
    joined = point_in_time.join(broadcast(benchmark_weeks), "week_start")
    return joined.select(
        "week_start", "series_id", "benchmark_ohlc4", "obs_date", "obs_value"
    )


def macro_market_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    series: Mapping[str, str] | None = None,
    instruments: Mapping[str, str] | None = None,
    intervals: Sequence[str] = ("1d", "1wk", "1mo", "3mo"),
    look_back_years: int = LOOK_BACK_YEARS,
    as_of: date = AS_OF,
    latest_only: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Resample economic series and market instruments of any frequency to a shared date axis for each of ``intervals``.

    ``series`` and ``instruments`` map display names to series ids and symbols respectively. If both are omitted, the
    full catalog is used; otherwise, if neither has entries, the catalog defaults are used. A period's value is the last
    observation for a series, or the bar's OHLC4 average for an instrument. Gaps stay null.

    Writes ``macro_market_panel_<interval>``, with display names as column names. Also writes the economic series as one
    document to ``macro_documents``, limited to the latest date if ``latest_only`` is set.
    """
    catalog = read_whole_table(spark, data_dir, "series_catalog")
    if series or instruments:
        catalog = build_custom_catalog(
            spark, {"macro": series or {}, "market": instruments or {}}
        )
    elif series is not None or instruments is not None:
        catalog = catalog.filter("is_default")
    macro, market = _split_catalog_by_kind(catalog)
    date_range = date_sub(lit(as_of), DAYS_PER_YEAR * look_back_years), lit(as_of)

    payloads = KeySet.of(macro, "series_id").select(_read_payloads(spark, data_dir))
    observations = get_latest_observations(
        payloads, in_range(col("obs_date"), *date_range)
    )
    daily_bars = read_prices(
        spark, data_dir, store_dir, KeySet.of(market, "ticker"), date_range
    ).days()
    if not output_dir:
        return align_periods(macro, observations, market, daily_bars, intervals)

    observations = materialize(observations)
    panel = materialize(
        align_periods(macro, observations, market, daily_bars, intervals)
    )
    columns = resolve_name_collisions(
        collect_column_names(macro.union(market).select("display_name")),
        ["period_start"],
    )
    for interval in dict.fromkeys(intervals):
        interval_rows = panel.filter(col("bar_interval") == interval)
        wide = pivot_to_wide(
            interval_rows, ["period_start"], "display_name", "period_value", columns
        )
        publish(wide, output_dir, f"macro_market_panel_{interval}")
    series = dict(macro.select("display_name", "series_id").collect())
    request = series_steps.build_ad_hoc_request(
        spark, series, look_back_years, as_of, latest_only
    )
    results = series_steps.join_request_observations(
        series_steps.requested_series(request, {}), observations
    )
    publish_documents(macro_documents(request, results), output_dir, "macro_documents")
    return panel


def catalog_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the full history of every catalog series and instrument in long format, labelled with its display name.

    The catalog codes are pushed down to both scans to skip other series and tickers. An instrument's value is its
    daily OHLC4 average. Writes ``catalog_history``, and writes entries with no history to
    ``catalog_entries_without_data``.
    """
    catalog = read_whole_table(spark, data_dir, "series_catalog")
    macro, market = _split_catalog_by_kind(catalog)
    observations = get_latest_observations(
        KeySet.of(macro, "series_id").select(_read_payloads(spark, data_dir))
    )
    daily_bars = read_prices(
        spark, data_dir, store_dir, KeySet.of(market, "ticker")
    ).daily()
    prices = daily_bars.select(
        "ticker", col("bar_date").alias("obs_date"), ohlc4().alias("obs_value")
    )

    columns = (
        "display_name",
        "obs_date",
        "source_kind",
        "source_code",
        "is_default",
        "obs_value",
    )
    history = observations.join(macro, "series_id").select(*columns)
    history = history.union(prices.join(market, "ticker").select(*columns))
    if output_dir:
        history = publish(history, output_dir, "catalog_history")
        unmatched_entries = catalog.join(
            history.select("display_name").distinct(), "display_name", "left_anti"
        )
        publish(unmatched_entries, output_dir, "catalog_entries_without_data")
    return history


def _split_catalog_by_kind(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the catalog into macro entries with a ``series_id`` column and market entries with a ``ticker`` column."""
    macro = filter_entries_by_kind(catalog, "macro").withColumn(
        "series_id", col("source_code")
    )
    return macro, filter_entries_by_kind(catalog, "market").withColumn(
        "ticker", upper("source_code")
    )


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bodies(spark, data_dir, "macro_payloads")


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_observations(parse_payloads(_read_payloads(spark, data_dir)))
