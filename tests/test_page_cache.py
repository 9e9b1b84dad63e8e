"""Tests that the page cache parses each distinct body once without changing the results."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf
from marketloom.sinks.tables import StoredTable
from marketloom.sources import page_cache
from marketloom.sources.page_cache import parse_bodies_with_cache
from tests.support.runs import as_if_large


def test_only_uncached_bodies_are_parsed(spark, tmp_path, monkeypatch):
    def count_cache_misses(pages):
        parsed_count = spark.sparkContext.accumulator(0)

        def get_lengths(bodies: pa.Array) -> pa.Array:
            parsed_count.add(len(bodies))
            return pa.array(
                [len(body or "") for body in bodies.to_pylist()], pa.int32()
            )

        pages_df = spark.createDataFrame(pages, "page_id bigint, body string")
        result = parse_bodies_with_cache(
            pages_df, "page_id", arrow_udf(get_lengths, "int"), "length", str(tmp_path)
        )
        assert sorted(result.collect()) == sorted(
            (page_id, len(body or "")) for page_id, body in pages
        )
        return parsed_count.value

    initial_pages = [
        (1, "a"),
        (1, "a"),
        (2, "bb"),
        *((retry, "a") for retry in range(3, 50)),
        (50, None),
        (51, ""),
    ]
    assert count_cache_misses([]) == 0
    assert count_cache_misses(initial_pages) == 3
    assert count_cache_misses(initial_pages) == 0
    assert count_cache_misses([*initial_pages, (60, "bb"), (61, "ccc")]) == 1
    with as_if_large(spark):
        assert count_cache_misses([*initial_pages, (61, "ccc"), (62, "dddd")]) == 1
    assert (
        len(StoredTable(spark, str(tmp_path), "page_length_v1").current_folders()) == 4
    )
    monkeypatch.setattr(page_cache, "READER_VERSION", 2)
    assert count_cache_misses(initial_pages) == 3
