"""Economic time series.

*Observations* have one row per series and date, so per-series windows and arrays are bounded by the number of dates.
*Readings* have one row per payload entry, so their count per series is unbounded.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lag,
    last,
    least,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    next_day,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    when,
)

from marketloom.functions.arrays import partition_point, last_per_key
from marketloom.functions.dates import DAYS_PER_YEAR, in_lookback_window
from marketloom.functions.numbers import relative_change
from marketloom.operators.joins import skew_aware_join
from marketloom.operators.records import get_latest_records
from marketloom.operators.reshape import create_literal_df
from marketloom.operators.timelines import with_previous_value
from marketloom.runtime import materialize

LOOK_BACK_YEARS = 2

_OBSERVATION = ["series_id", "obs_date"]
_CALENDAR_DAYS = date.max.toordinal()


def build_ad_hoc_request(
    spark: SparkSession,
    series: Mapping[str, str],
    look_back_years: int,
    as_of: date,
    latest_only: bool,
) -> DataFrame:
    """Build an ad hoc request with the same schema as saved requests and a ``request_id`` of 0."""
    series_list = [
        {"display_name": name, "series_id": series_id}
        for name, series_id in series.items()
    ]
    schema_ddl = (
        "request_id bigint, requested_at date, series_list array<struct<display_name: string, series_id: string>>, "
        "look_back_years int, latest_only boolean"
    )
    return create_literal_df(
        spark, [(0, as_of, series_list, look_back_years, latest_only)], schema_ddl
    )


def with_request_defaults(requests: DataFrame) -> DataFrame:
    """Fill null request parameters with their defaults."""
    return requests.fillna({"look_back_years": LOOK_BACK_YEARS, "latest_only": False})


def requested_series(requests: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Return one row per request and display name, using ``defaults`` (name to series id) if a request lists none."""
    default_entries = [
        struct(lit(name).alias("display_name"), lit(series_id).alias("series_id"))
        for name, series_id in defaults.items()
    ]
    entries = when(size("series_list") > 0, col("series_list")).otherwise(
        array(*default_entries)
    )
    unique_entries = last_per_key(
        F.filter(entries, lambda entry: entry["display_name"].isNotNull()),
        "display_name",
    )
    return with_request_defaults(requests).select(
        "request_id",
        inline(unique_entries),
        "look_back_years",
        "latest_only",
        col("requested_at").cast("date").alias("as_of"),
    )


def requested_date_ranges(series_requests: DataFrame) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` spanning each series' lookback windows, in days since the epoch."""
    as_of_day = unix_date("as_of")
    first_day = F.min(as_of_day - col("look_back_years").cast("long") * DAYS_PER_YEAR)
    return series_requests.groupBy("series_id").agg(
        first_day.alias("first_day"), F.max(as_of_day).alias("last_day")
    )


def join_request_observations(
    series_requests: DataFrame, observations: DataFrame
) -> DataFrame:
    """Join each row of ``requested_series`` to the ``observations`` in its lookback window, by ascending date.

    ``latest_only`` keeps the latest date across *all* of the request's series, so a lagging series comes back empty.
    """
    histories = observations.groupBy("series_id").agg(
        sort_array(collect_list(struct("obs_date", "obs_value"))).alias("history")
    )
    joined = skew_aware_join(
        series_requests, histories, ["series_id"], "left"
    ).withColumn("found", _look_back_slice())
    last_date = F.max(try_element_at("found", lit(-1))["obs_date"]).over(
        Window.partitionBy("request_id")
    )

    def should_include(obs: Column) -> Column:
        return obs["obs_value"].isNotNull() & (
            ~col("latest_only") | (obs["obs_date"] == col("last_date"))
        )

    return joined.withColumn("last_date", last_date).select(
        "request_id",
        "display_name",
        "series_id",
        "look_back_years",
        "latest_only",
        coalesce(F.filter("found", should_include), array()).alias("observations"),
    )


def _look_back_slice() -> Column:
    """Slice the sorted ``history`` array to the request's lookback window."""

    def count_older_than(days: Column) -> Column:
        return partition_point(
            col("history"),
            _CALENDAR_DAYS,
            lambda o: datediff("as_of", o["obs_date"]) > days,
        )

    start = count_older_than(col("look_back_years").cast("long") * DAYS_PER_YEAR)
    end = count_older_than(lit(-1))
    return F.slice("history", start + 1, greatest(end - start, lit(0)))


def latest_per_series(
    observations: DataFrame, as_of: date, look_back_years: int
) -> DataFrame:
    """Return each series' latest value in the lookback window, its age, and its lag behind the freshest series."""
    recent = observations.filter(
        col("obs_value").isNotNull()
        & in_lookback_window(col("obs_date"), as_of, look_back_years)
    )
    latest = materialize(
        recent.groupBy("series_id").agg(
            F.max("obs_date").alias("obs_date"),
            max_by("obs_value", "obs_date").alias("obs_value"),
        )
    )
    max_obs_date = latest.agg(F.max("obs_date")).scalar()
    return latest.withColumns(
        {
            "age_days": datediff(lit(as_of), "obs_date"),
            "days_behind": datediff(max_obs_date, "obs_date"),
        }
    )


def period_and_year_changes(observations: DataFrame) -> DataFrame:
    """Compute each value's relative change from the previous value and from the latest value at least a year older."""
    window = Window.partitionBy("series_id").orderBy("day_no")
    year_ago_window = window.rangeBetween(Window.unboundedPreceding, -DAYS_PER_YEAR)
    value = col("obs_value")
    return (
        observations.filter(value.isNotNull())
        .withColumn("day_no", unix_date("obs_date"))
        .select(
            *_OBSERVATION,
            value,
            relative_change(value, lag(value).over(window)).alias("period_change"),
            last("obs_date").over(year_ago_window).alias("base_date"),
            relative_change(value, last(value).over(year_ago_window)).alias(
                "year_change"
            ),
        )
    )


def find_revisions(readings: DataFrame) -> DataFrame:
    """Return the observations whose value changed between consecutive payloads, ignoring null values."""
    per_payload = get_latest_records(
        readings, [*_OBSERVATION, "response_id"], ["entry_no"]
    ).filter(col("obs_value").isNotNull())
    order_by = ["fetched_at", "response_id"]
    is_revised = col("obs_value") != col("previous")
    return (
        with_previous_value(
            per_payload, _OBSERVATION, order_by, "obs_value", "previous"
        )
        .groupBy(*_OBSERVATION)
        .agg(
            count("*").alias("reading_count"),
            count_if(is_revised).alias("revision_count"),
            min_by("obs_value", struct(*order_by)).alias("first_reading"),
            max_by("obs_value", struct(*order_by)).alias("latest_reading"),
            F.max(when(is_revised, col("fetched_at"))).alias("last_revised_at"),
        )
        .filter(col("revision_count") > 0)
    )


def weekly_point_in_time_values(
    readings: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """For each Monday in the range, return each series' latest value that was dated and fetched before that day.

    A reading is valid from the Monday after its fetch until the next reading for the same date. It is also superseded
    once a later date has a value that is never withdrawn. This limits nearly all validity intervals to a few weeks or
    none, so they can be exploded into weeks without multiplying the full history by the number of weeks.
    """
    start = lit(first_week).cast("date")
    end = date_add(lit(last_week), 7)
    fetched = readings.withColumn(
        "known_from", greatest(next_day("fetched_at", "Mon"), start)
    )
    in_range = fetched.filter(
        (col("known_from") < end) & (col("obs_date") < lit(last_week))
    )
    versions = get_latest_records(
        in_range,
        [*_OBSERVATION, "known_from"],
        ["fetched_at", "response_id", "entry_no"],
    )

    desc_window = Window.partitionBy("series_id").orderBy(
        desc("obs_date"), desc("known_from")
    )
    later_rows = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    obs_date = col("obs_date")
    has_value = col("obs_value").isNotNull()
    intervals = versions.withColumns(
        {
            "shown_from": greatest("known_from", next_day(obs_date, "Mon")),
            "replaced_from": when(
                lag(obs_date).over(desc_window) == obs_date,
                lag("known_from").over(desc_window),
            ),
            "is_withdrawn_later": F.min(when(~has_value, obs_date))
            .over(later_rows)
            .eqNullSafe(obs_date),
        }
    )
    superseded_from = F.min(
        when(has_value & ~col("is_withdrawn_later"), col("shown_from"))
    ).over(later_rows)
    bounded_intervals = intervals.withColumn(
        "shown_until", least("replaced_from", superseded_from, end)
    )
    weeks = sequence("shown_from", date_sub("shown_until", 7), make_dt_interval(lit(7)))
    return (
        bounded_intervals.filter(has_value & (col("shown_from") < col("shown_until")))
        .withColumn("week_start", explode(weeks))
        .groupBy("week_start", "series_id")
        .agg(
            F.max(obs_date).alias("obs_date"),
            max_by("obs_value", obs_date).alias("obs_value"),
        )
    )
