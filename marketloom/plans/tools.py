"""Restartable entry point that processes all stored screen, summary and macro requests."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from marketloom.operators.joins import skew_aware_join
from marketloom.operators.screening import run_screens
from marketloom.operators.series import with_request_defaults
from marketloom.plans.macro import resolve_macro_requests
from marketloom.runtime import materialize, get_working_dir
from marketloom.settings import SUMMARY_URL
from marketloom.sinks import documents
from marketloom.sinks.tables import DocumentTable, StreamedDocumentTable
from marketloom.sources.screen_requests import resolve_requests
from marketloom.sources.screener_pages import extract_page_view_rows
from marketloom.sources.summary_pages import (
    deduplicate_fetches,
    parse_pages,
    with_metrics,
)
from marketloom.sources.tables import (
    SCHEMAS,
    read_bodies,
    read_whole_table,
    repartition_if_small,
)


@dataclass(frozen=True)
class Tool:
    """A request type. ``answer`` builds response documents from ``tables``, the first of which holds the requests."""

    tables: tuple[str, ...]
    request_id: str
    answer: Callable[..., DataFrame]
    output: type[DocumentTable] = DocumentTable


def _build_screen_responses(requests: DataFrame, pages: DataFrame) -> DataFrame:
    resolved_df = resolve_requests(requests)
    valid_df = resolved_df.filter("is_valid")
    requested_pages_df = skew_aware_join(
        pages, requests.select("screen_id"), ["screen_id"], "left_semi"
    )
    results_df = materialize(
        run_screens(valid_df, extract_page_view_rows(requested_pages_df))
    )
    errors_df = documents.invalid_screen_documents(resolved_df.filter(~col("is_valid")))
    return documents.screen_documents(valid_df, results_df).unionByName(errors_df)


def _build_summary_responses(pages: DataFrame) -> DataFrame:
    return documents.summary_documents(
        with_metrics(deduplicate_fetches(parse_pages(pages))), SUMMARY_URL
    )


def _build_macro_responses(
    requests: DataFrame, payloads: DataFrame, catalog: DataFrame
) -> DataFrame:
    results_df = resolve_macro_requests(
        repartition_if_small(requests), payloads, catalog
    )
    return documents.macro_documents(with_request_defaults(requests), results_df)


TOOLS = {
    "screen": Tool(
        ("screen_requests", "screener_pages"),
        "screen_id",
        _build_screen_responses,
        StreamedDocumentTable,
    ),
    "summary": Tool(("summary_pages",), "fetch_id", _build_summary_responses),
    "macro": Tool(
        ("macro_requests", "macro_payloads", "series_catalog"),
        "request_id",
        _build_macro_responses,
    ),
}


def answer_tool_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tools: Sequence[str] = tuple(TOOLS),
    requests_per_commit: int = 1_000_000,
) -> DataFrame:
    """Process the stored ``screen``, ``summary`` and ``macro`` requests and return the outcome of each.

    Each tool writes JSON documents to a table named after it; invalid and blocked requests get an error document. A run
    processes only requests that have no document yet and commits them in ranges of about ``requests_per_commit`` IDs,
    so an interrupted run loses at most one range. Outcomes are read back from the stored documents.
    """
    unknown_tools = [name for name in tools if name not in TOOLS]
    if unknown_tools or not tools:
        raise ValueError(
            f"unknown tool(s) {unknown_tools}; choose one or more of {', '.join(TOOLS)}"
        )
    inputs = {
        name: [
            _read_input_table(spark, data_dir, table) for table in TOOLS[name].tables
        ]
        for name in tools
    }

    folder = get_working_dir(spark, output_dir)
    reports = [
        _process_pending_requests(name, tables, folder, requests_per_commit)
        for name, tables in inputs.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def _read_input_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return (read_bodies if "body" in SCHEMAS[table] else read_whole_table)(
        spark, data_dir, table
    )


def _process_pending_requests(
    name: str, tables: list[DataFrame], folder: str, batch_size: int
) -> DataFrame:
    tool, key = TOOLS[name], TOOLS[name].request_id
    output_table = tool.output(tables[0].sparkSession, folder, name)
    pending_ids_df = tables[0].select(key).distinct()
    is_resumed = output_table.exists()
    if is_resumed:
        processed_ids_df = documents.extract_outcomes(output_table.read_heads()).select(
            col("request_id").alias(key)
        )
        pending_ids_df = pending_ids_df.join(processed_ids_df, key, "left_anti")
    pending_ids_df = materialize(pending_ids_df)

    count = pending_ids_df.count()
    for in_range in (
        _id_range_predicates(pending_ids_df, -(-count // batch_size))
        if count or not is_resumed
        else ()
    ):
        requests, *other_inputs = (
            table.filter(in_range) if key in table.columns else table
            for table in tables
        )
        if is_resumed:
            requests = skew_aware_join(
                requests, pending_ids_df.filter(in_range), [key], "left_semi"
            )
        output_table.append(tool.answer(requests, *other_inputs))
    return documents.extract_outcomes(output_table.read_heads()).select(
        lit(name).alias("tool"), "*"
    )


def _id_range_predicates(ids_df: DataFrame, count: int) -> Iterator[Column]:
    """Yield predicates that split all IDs into about ``count`` equal-sized ranges and allow data skipping."""
    (key,), quantiles = ids_df.columns, [i / count for i in range(1, count)]
    boundaries = (
        ids_df.agg(percentile_approx(key, quantiles)).first()[0] if quantiles else []
    )
    for lower, upper in pairwise([None, *sorted(set(boundaries)), 2**63 - 1]):
        yield (
            col(key) <= upper
            if lower is None
            else (col(key) > lower) & (col(key) <= upper)
        )
