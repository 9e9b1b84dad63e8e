"""Test that source mixing approximates its targets using deterministic fixed-size sampling."""

import math
import random
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketloom.llm import jobs
from marketloom.llm.mixing import mix_sources, plan_mix
from tests.llm import plain
from tests.llm.corpus import (
    collect_and_assert_input_preserved,
    get_physical_plan,
    with_colliding_columns,
)


def sum_by_source(rows, value_fn):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += value_fn(row)
    return totals


def assert_expected_targets(plan_rows):
    sizes = sum_by_source(plan_rows, lambda row: row["size"])
    targets = plain.compute_mixing_targets(sizes)
    for row in plan_rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert (
            row["size"] == 0
            or abs(row["copies"] - row["target"] / row["source_size"]) < 1
            and row["copies"] <= 3
        )
    return targets


def test_job_approximates_targets_without_python_udfs(
    spark, sample_dir, sample_documents
):
    result_df = jobs.source_mix(spark, sample_dir)
    plan_rows = result_df.collect()
    sizes = {
        doc_id: len(plain.split_words(row["text"]))
        for doc_id, row in sample_documents.items()
    }
    assert sorted(tuple(row[:2]) for row in plan_rows) == sorted(sizes.items())
    assert sum_by_source(plan_rows, lambda row: row.taken) == pytest.approx(
        assert_expected_targets(plan_rows), rel=0.05
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_mix_matches_plan_on_edge_cases(odd, large_groups):
    rows, docs_df = odd
    plan_rows = collect_and_assert_input_preserved(
        plan_mix(with_colliding_columns(docs_df)),
        rows,
        ["size", "source_size", "target", "copies"],
    )
    assert all(row["size"] == len(plain.split_words(row["text"])) for row in plan_rows)
    assert not any(row["copies"] for row in plan_rows if row["size"] == 0)
    assert any(row["target"] == 3 * row["source_size"] for row in plan_rows)
    assert_expected_targets(plan_rows)

    mixed_df = mix_sources(with_colliding_columns(docs_df).repartition(3))
    assert mixed_df.columns == with_colliding_columns(docs_df).columns
    planned_counts = Counter(
        (row["doc_id"], row["text"]) for row in plan_rows for _ in range(row["copies"])
    )
    assert (
        Counter((row.doc_id, row.text) for row in mixed_df.collect()) == planned_counts
    )


def test_sample_has_fixed_size_and_weighted_inclusion_probabilities(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id < 16000, 'hot', 'other') AS source", "id % 4 AS grade"
    )
    plan_df = plan_mix(
        docs_df, {"hot": 1.0}, volume=1.0, size=lit(10), preference=col("grade")
    )
    sampled_by_grade = dict(
        plan_df.where("source = 'hot'")
        .groupBy("grade")
        .agg(F.sum(col("copies") - 1))
        .collect()
    )
    assert sum(sampled_by_grade.values()) == 4000
    assert sampled_by_grade == pytest.approx(
        {0: 0, 1: 4000 / 6, 2: 8000 / 6, 3: 2000}, rel=0.1
    )
    assert plan_df.where("source = 'other' AND copies > 0").isEmpty()


def deterministic_uniform(doc_id, size):
    state = 42
    for value in (
        struct.pack("<i", 0),
        struct.pack("<q", doc_id),
        struct.pack("<q", size),
    ):
        state = xxhash.xxh64(value, state).intdigest()
    return ((state >> 12) + 0.5) / 2**52


def reference_copy_counts(sizes, target):
    """Return copy counts for one source's documents by sorting each stratum by Pareto rank, longest documents first."""
    (base_copies, fraction), strata, carryover = (
        divmod(target / sum(sizes.values()), 1),
        defaultdict(dict),
        0,
    )
    copies = dict.fromkeys(sizes, int(base_copies))
    for doc_id, size in sizes.items():
        strata[math.floor(3 * math.log2(size + 0.5))][doc_id] = size
    for _, stratum in sorted(strata.items(), reverse=True):
        total_words = sum(stratum.values())
        size_biased_mean = sum(size**2 for size in stratum.values()) / total_words
        sample_size = min(
            len(stratum),
            max(
                0,
                math.floor(
                    (carryover + fraction * total_words) / size_biased_mean + 0.5
                ),
            ),
        )
        carryover += fraction * total_words - (
            total_words
            if sample_size == len(stratum)
            else sample_size * size_biased_mean
        )
        ranks = {}
        for doc_id, size in stratum.items():
            uniform = deterministic_uniform(doc_id, size)
            inclusion_prob = min(max(sample_size * size / total_words, 1e-9), 1 - 1e-9)
            ranks[doc_id] = (
                uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))
            )
        for doc_id in sorted(stratum, key=ranks.get)[:sample_size]:
            copies[doc_id] += 1
    return copies


def test_sample_matches_reference_and_is_within_tolerance_of_target(spark):
    rng = random.Random(0)
    doc_counts = {"a": 900, "b": 300, "c": 700, "d": 1, "e": 7, "f": 2}
    rows = [
        (source, int(2 ** rng.uniform(0, 9)))
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows = [
        (n, source, 1000 * size if source in "de" else size)
        for n, (source, size) in enumerate(rows)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, source string, words bigint")
    plan_rows = plan_mix(docs_df, size=col("words")).collect()
    for source, target in assert_expected_targets(plan_rows).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert {row.doc_id: row.copies for row in source_rows} == reference_copy_counts(
            {row.doc_id: row.size for row in source_rows}, target
        )
        total_words = sum(row.size * row.copies for row in source_rows)
        sampled_words = (
            total_words
            - target // source_rows[0].source_size * source_rows[0].source_size
        )
        assert (
            abs(total_words - target)
            <= max(row.size for row in source_rows) / 2 + 0.26 * sampled_words
        )


def test_empty_input_returns_no_rows_and_negative_weights_raise(no_documents):
    assert mix_sources(no_documents).collect() == []
    with pytest.raises(ValueError, match="weights"):
        plan_mix(no_documents, {"web": -1})
