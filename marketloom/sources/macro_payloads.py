"""Parse stored economic series responses, which are JSON payloads of dated observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    lit,
    posexplode_outer,
    to_json,
    transform,
    when,
)

from marketloom.functions.arrays import bind_once
from marketloom.functions.json_text import parse_json_strict, quote_json_numbers
from marketloom.functions.numbers import parse_number
from marketloom.operators.records import get_latest_records

OBSERVATION_KEY_COLUMNS = ("series_id", "obs_date")
OBSERVATION_VERSION_COLUMNS = ("fetched_at", "response_id", "entry_no")
REJECT_FIELDS = {
    "response_id": "bigint",
    "entry_no": "int",
    "series_id": "string",
    "fetched_at": "timestamp_ntz",
    "reason": "string",
    "content": "string",
}

_ENTRY_SCHEMA = "date:string,value:string"
# Spark returns these strings, quotes included, for an unquoted number that overflows a double.
_INFINITY_LITERALS = ['"Infinity"', '"-Infinity"']
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload's ``body`` into ``entries``.

    If the body is not a complete JSON object with an ``observations`` array, ``entries`` is null and ``body`` is kept.
    """
    body = col("body")

    def reparse_on_overflow(entries: Column) -> Column:
        has_overflow = arrays_overlap(entries["value"], lit(_INFINITY_LITERALS))
        return when(has_overflow, _parse_entries(quote_json_numbers(body))).otherwise(
            entries
        )

    parsed = payloads.withColumn(
        "entries", bind_once(_parse_entries(body), reparse_on_overflow)
    )
    return parsed.withColumn("body", when(col("entries").isNull(), body))


def _parse_entries(body: Column) -> Column:
    entries = parse_json_strict(body, f"observations:array<struct<{_ENTRY_SCHEMA}>>")[
        "observations"
    ]
    # If the array contains non-objects, fall back to parsing each entry separately to recover the valid ones.
    raw_entries = parse_json_strict(body, "observations:array<string>")["observations"]
    return coalesce(
        entries,
        transform(raw_entries, lambda text: parse_json_strict(text, _ENTRY_SCHEMA)),
    )


def extract_observations(
    parsed: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return one row per entry with a valid date. Non-numeric values, such as ``.``, become null.

    ``condition`` optionally filters entries on ``obs_date`` and the payload columns.
    """
    entries = _explode_entries_with_date(parsed).dropna(subset="obs_date")
    value = parse_number(col("entry.value"))
    filtered = entries if condition is None else entries.filter(condition)
    return filtered.select(
        *OBSERVATION_KEY_COLUMNS, value.alias("obs_value"), *OBSERVATION_VERSION_COLUMNS
    )


def validate_entries(parsed: DataFrame) -> DataFrame:
    """Return both valid observations and rejected entries. Only rejected entries have a ``reason``."""
    has_bad_date = col("entry_no").isNotNull() & col("obs_date").isNull()
    entries = _explode_entries_with_date(
        parsed.withColumn("is_unreadable", col("entries").isNull())
    )
    return entries.filter(col("is_unreadable") | col("entry_no").isNotNull()).select(
        *OBSERVATION_KEY_COLUMNS,
        parse_number(col("entry.value")).alias("obs_value"),
        *OBSERVATION_VERSION_COLUMNS,
        when(col("is_unreadable"), "unreadable")
        .when(has_bad_date, "bad_date")
        .alias("reason"),
        coalesce("body", to_json("entry")).alias("content"),
    )


def get_rejected_entries(parsed: DataFrame) -> DataFrame:
    """Return the rows ``extract_observations`` drops: malformed payloads (null ``entry_no``) and invalid dates."""
    return validate_entries(parsed).dropna(subset="reason").select(*REJECT_FIELDS)


def get_latest_observations(
    payloads: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return the latest observation for each series and date, even if its value is null."""
    latest = get_latest_records(
        extract_observations(parse_payloads(payloads), condition),
        OBSERVATION_KEY_COLUMNS,
        OBSERVATION_VERSION_COLUMNS,
    )
    return latest.select(*OBSERVATION_KEY_COLUMNS, "obs_value")


def _explode_entries_with_date(parsed: DataFrame) -> DataFrame:
    raw_date = col("entry.date")
    entries = parsed.select("*", posexplode_outer("entries").alias("entry_no", "entry"))
    return entries.withColumn(
        "obs_date", when(raw_date.rlike(_ISO_DATE_PATTERN), raw_date.try_cast("date"))
    )
