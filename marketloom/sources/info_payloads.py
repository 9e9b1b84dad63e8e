"""Parse company info payloads (one JSON object per fetch) into a profile and an open-ended set of statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    map_filter,
    map_from_arrays,
    struct,
    transform,
    transform_values,
    when,
)

from marketloom.functions import json_text
from marketloom.functions.arrays import bind_once, last_per_key
from marketloom.functions.text import empty_to_null, snake_case
from marketloom.operators.records import get_latest_records, upper_tickers

PAYLOAD_VERSION = ("fetched_at", "payload_id")

# The slowly changing keys that make up a profile. All other keys are statistics.
PROFILE_KEYS = (
    "symbol",
    "short_name",
    "long_name",
    "uuid",
    "address1",
    "address2",
    "fax",
    "city",
    "state",
    "zip",
    "country",
    "phone",
    "website",
    "industry",
    "industry_key",
    "industry_disp",
    "sector",
    "sector_key",
    "sector_disp",
    "long_business_summary",
    "full_time_employees",
    "ir_website",
    "company_officers",
)


def unreadable_payloads(payloads: DataFrame) -> DataFrame:
    """Return the distinct payloads whose body is not a complete JSON object."""
    return payloads.filter(~json_text.is_object(col("body"))).distinct()


def current_info(payloads: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse each ticker's latest valid payload into ``info``, a map from snake_case key to JSON member.

    If several keys normalize to the same name, the last one in the payload is kept. ``extra_columns`` lists additional
    payload columns to include.
    """
    valid_payloads = payloads.filter(json_text.is_object(col("body")))
    members = transform(
        json_text.members(col("body")),
        lambda m: m.withField("key", snake_case(m["key"])),
    )
    info = bind_once(
        last_per_key(members, "key"),
        lambda deduped: map_from_arrays(deduped["key"], deduped),
    )
    return get_latest_records(valid_payloads, ["ticker"], PAYLOAD_VERSION).select(
        "ticker", *extra_columns, info.alias("info")
    )


def profile_field(key: str) -> Column:
    """Extract a typed profile column from the output of ``current_info``."""
    member = col("info")[key]
    if key == "full_time_employees":
        return json_text.get_integer(member).alias(key)
    if key == "company_officers":
        return _parse_officers(json_text.get_text(member, "array")).alias(key)
    return member["text"].alias(key)


def statistic(key: str) -> Column:
    """Extract a numeric statistic from the output of ``current_info``; null if it is missing or not a JSON number."""
    return json_text.get_number(col("info")[key]).alias(key)


def profiles(info: DataFrame) -> DataFrame:
    """Build the profile table from the output of ``current_info``: one row per ticker, one column per profile key."""
    return info.select(*info.drop("info").columns, *map(profile_field, PROFILE_KEYS))


def statistics(info: DataFrame) -> DataFrame:
    """Return the ``current_info`` statistics as one row per ticker and key, so new keys need no schema change."""
    return explode_typed_members(info).filter(~col("stat_key").isin(*PROFILE_KEYS))


def statistics_map() -> Column:
    """Return the statistics of a ``current_info`` row as a map, so a newer payload can overwrite them all at once."""
    stats = map_filter("info", lambda key, _: ~key.isin(*PROFILE_KEYS))
    return transform_values(
        stats, lambda _, member: struct(*_typed_value_columns(member))
    )


def explode_typed_members(info: DataFrame) -> DataFrame:
    """Explode ``info`` into one row per key, with its JSON ``kind`` and either ``num_value`` or ``text_value``."""
    entries = info.select("ticker", explode_outer("info").alias("stat_key", "member"))
    return entries.dropna(subset="stat_key").select(
        "ticker", "stat_key", *_typed_value_columns(col("member"))
    )


def _typed_value_columns(member: Column) -> list[Column]:
    return [
        when(member["kind"].isin("array", "object"), "nested")
        .otherwise(member["kind"])
        .alias("kind"),
        json_text.get_number(member).alias("num_value"),
        when(member["kind"] != "number", member["text"]).alias("text_value"),
    ]


def extract_registrations(payloads: DataFrame) -> DataFrame:
    """Return the uppercased ticker of each valid payload, with its ``uuid`` as ``registration`` if present."""
    valid_payloads = upper_tickers(payloads).filter(json_text.is_object(col("body")))
    uuid_member = json_text.get_last_member(json_text.members(col("body")), "uuid")
    registration = bind_once(
        uuid_member, lambda member: empty_to_null(json_text.get_text(member, "string"))
    )
    return valid_payloads.select(
        "ticker", *PAYLOAD_VERSION, registration.alias("registration")
    )


def _parse_officers(array_text: Column) -> Column:
    def parse_officer(members: Column) -> Column:
        return struct(
            json_text.get_text(
                json_text.get_last_member(members, "name"), "string"
            ).alias("name"),
            json_text.get_text(
                json_text.get_last_member(members, "title"), "string"
            ).alias("title"),
            json_text.get_integer(json_text.get_last_member(members, "age")).alias(
                "age"
            ),
            json_text.get_integer(json_text.get_last_member(members, "totalPay")).alias(
                "total_pay"
            ),
        )

    objects = F.filter(
        json_text.elements(array_text), lambda element: element["kind"] == "object"
    )
    return transform(
        objects,
        lambda element: bind_once(json_text.members(element["text"]), parse_officer),
    )
