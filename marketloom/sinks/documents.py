"""JSON response documents for screen, summary and macro requests.

Summary and macro responses are rows of ``request_id`` and ``document``. A screen without a limit can return the whole
market, so its response is never held in a single value. Instead it is split into rows of ``request_id``, ``position``
and ``fragment``, which a ``StreamedDocumentTable`` writes in order as a single line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    expr,
    from_json,
    inline,
    lit,
    map_concat,
    map_from_arrays,
    map_keys,
    map_values,
    rtrim,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from marketloom.functions.json_text import document
from marketloom.functions.text import fill_template
from marketloom.operators.field_types import parse_numeric_cell
from marketloom.operators.metrics import typed_metrics

# Subscriber-only sections of a summary page, which never appear in the metrics.
PREMIUM_ONLY_SECTIONS = ("insider_trades", "guru_trades")

# Screen rows past this position are concatenated into blocks of this size before being shuffled to the writer.
BLOCK_ROWS = 1000


def screen_documents(requests_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Build the document fragments for each valid request: its filters, sort order, row count and typed rows.

    The rows of a large screen are grouped into position ranges, which are sorted in parallel and concatenated into one
    fragment each. The writer then only has to sort the ranges. Reads ``results_df`` three times.
    """

    def cast_cell(field: Column, cell: Column) -> Column:
        field_type = col("types")[field]
        return when(field_type == "text", cell.cast("variant")).otherwise(
            parse_numeric_cell(cell, field_type).cast("variant")
        )

    ticker_map = create_map(lit("ticker"), col("ticker").cast("variant"))
    row_json = to_json(map_concat(ticker_map, transform_values("cells", cast_cell)))
    position = col("row_position")
    row_fragment = (position, concat(when(position > 1, ",").otherwise(""), row_json))
    first_block_df, overflow_df = (
        _build_fragments(
            results_df.filter((position > BLOCK_ROWS) == is_overflow), row_fragment
        )
        for is_overflow in (False, True)
    )
    fragments_df = first_block_df.union(_concat_fragment_blocks(overflow_df))

    counts_df = requests_df.join(
        results_df.groupBy("screen_id").count(), "screen_id", "left"
    ).fillna({"count": 0})
    count = col("count")
    header = document(
        request_id=col("screen_id"),
        filters=col("filters"),
        order=col("sort_order"),
        count=count,
    )
    prefix = concat(rtrim(header, lit("}")), lit(',"rows":['))
    return fragments_df.union(
        _build_fragments(counts_df, (lit(0), prefix), (count + 1, lit("]}")))
    )


def invalid_screen_documents(requests_df: DataFrame) -> DataFrame:
    """Build a single-fragment error document for each invalid request."""
    error_json = document(
        request_id=col("screen_id"), error=lit("invalid"), detail=col("problem")
    )
    return _build_fragments(requests_df, (lit(0), error_json))


def _build_fragments(
    screens_df: DataFrame, *fragments: tuple[Column, Column]
) -> DataFrame:
    structs = [
        struct(position.cast("long").alias("position"), text.alias("fragment"))
        for position, text in fragments
    ]
    return screens_df.select(
        col("screen_id").alias("request_id"), inline(array(*structs))
    )


def _concat_fragment_blocks(fragments_df: DataFrame) -> DataFrame:
    block_keys = ["request_id", "block"]
    blocks_df = fragments_df.withColumn(
        "block", expr(f"(position - 1) DIV {BLOCK_ROWS}")
    ).repartition(*block_keys)
    sorted_fragments = sort_array(collect_list(struct("position", "fragment")))[
        "fragment"
    ]
    return (
        blocks_df.groupBy(*block_keys)
        .agg(F.min("position"), array_join(sorted_fragments, "\t"))
        .drop("block")
    )


def summary_documents(pages_df: DataFrame, url_template: str) -> DataFrame:
    """Build a document for each page with its typed metrics (integer, float, text or null) or its block reason."""

    def to_variant(_: Column, value: Column) -> Column:
        int_value = when(
            value["kind"] == "int", value["num_value"].try_cast("decimal(38,0)")
        )
        return coalesce(
            *(
                column.cast("variant")
                for column in (int_value, value["num_value"], value["text_value"])
            )
        )

    common_fields = {"request_id": col("fetch_id"), "ticker": col("ticker")}
    success_json = document(
        **common_fields,
        source_url=fill_template(url_template, ticker=col("ticker")),
        metrics=transform_values(typed_metrics(), to_variant),
        premium_only_sections=lit(list(PREMIUM_ONLY_SECTIONS)),
    )
    blocked_json = document(**common_fields, error=lit("blocked"), detail=col("detail"))
    response_json = when(col("detail").isNull(), success_json).otherwise(blocked_json)
    return pages_df.select(
        col("fetch_id").alias("request_id"), response_json.alias("document")
    )


def macro_documents(requests_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Build a document for each request with its series, effective parameters and observations by display name."""
    points = transform(
        "observations",
        lambda o: struct(o["obs_date"].alias("date"), o["obs_value"].alias("value")),
    )
    entries = sort_array(
        collect_list(struct("display_name", "series_id", points.alias("observations")))
    )
    joined_df = requests_df.join(
        results_df.groupBy("request_id").agg(entries.alias("entries")),
        "request_id",
        "left",
    )
    joined_df = joined_df.withColumn("entries", coalesce("entries", array()))
    response_json = document(
        request_id=col("request_id"),
        series=map_from_arrays("entries.display_name", "entries.series_id"),
        look_back_years=col("look_back_years"),
        latest_only=col("latest_only"),
        observations=map_from_arrays("entries.display_name", "entries.observations"),
    )
    return joined_df.select("request_id", response_json.alias("document"))


def extract_outcomes(documents_df: DataFrame) -> DataFrame:
    """Parse each request's ``outcome`` and ``result_count`` from the stored document headers of any tool."""
    schema = (
        "request_id bigint, error string, count bigint, metrics map<string,string>, "
        "observations map<string,array<struct<date:string>>>"
    )
    parsed_df = documents_df.select(inline(array(from_json("document", schema))))
    observation_count = aggregate(
        map_values("observations"), lit(0), lambda acc, points: acc + size(points)
    )
    return parsed_df.select(
        "request_id",
        coalesce("error", lit("ok")).alias("outcome"),
        coalesce(
            "count", array_size(map_keys("metrics")), observation_count, lit(0)
        ).alias("result_count"),
    )
