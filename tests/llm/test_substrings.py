"""Tests that relative Lempel-Ziv parsing removes exactly the words covered by duplicate windows."""

import random
from collections import Counter
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import jobs
from marketloom.llm.parcels import pack_records, unpack_keys, unpack_records
from marketloom.llm.substrings import (
    _link_to_first_occurrence,
    find_long_factors,
    remove_repeated_passages,
)
from tests.llm import plain
from tests.llm.corpus import (
    Doc,
    collect_and_assert_input_preserved,
    create_documents_df,
    generate_text,
    with_colliding_columns,
)

word_list_strategy = st.lists(st.sampled_from([b"a", b"b", b"ab"]), max_size=30)
int64_strategy = st.integers(-(2**63), 2**63 - 1) | st.integers(-200, 200)


def test_edge_case_rows_match_brute_force(odd):
    rows, docs_df = odd
    added_columns = ["n_words", "n_removed", "spans", "kept_text"]
    results = collect_and_assert_input_preserved(
        remove_repeated_passages(with_colliding_columns(docs_df)), rows, added_columns
    )
    id_text_pairs = [(row["doc_id"], row["text"]) for row in results]
    for row, expected_words in zip(
        results, plain.remove_duplicate_spans(id_text_pairs)
    ):
        assert plain.split_words(row["kept_text"]) == expected_words
        assert row["n_words"] - row["n_removed"] == len(expected_words)
        assert row["n_removed"] == sum(span.end - span.start for span in row["spans"])
        assert row["n_removed"] or row["kept_text"] == row["text"]
    assert Counter(
        row["n_removed"] for row in results if row["doc_id"] in (166, 167, 170)
    ) == {0: 3, 300: 1}


def test_job_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(
        (files("marketloom.llm") / "sql" / "repeated_passages.sql").read_text()
    ).fetchall()
    assert sorted(
        map(tuple, jobs.repeated_passages(spark, sample_dir).collect())
    ) == sorted(expected)


def test_overlapping_factors_from_small_vocabulary_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        Doc(rng.getrandbits(62), " ".join(rng.choices("abc", k=rng.randint(0, 200))))
        for _ in range(40)
    ]
    results = remove_repeated_passages(
        create_documents_df(spark, rows), min_words=8
    ).collect()
    expected = plain.remove_duplicate_spans(
        [(row.doc_id, row.text) for row in results], 8
    )
    assert [plain.split_words(row.kept_text) for row in results] == expected


def test_preserves_whitespace_between_remaining_words(spark):
    passage = " ".join(generate_text(1, 13).split())
    rows = [
        Doc(1, passage),
        Doc(2, f"Before\tthis:\n{passage}\nand  after."),
        Doc(3, passage.rpartition(" ")[0]),
    ]
    kept_text_by_id = dict(
        remove_repeated_passages(create_documents_df(spark, rows))
        .select("doc_id", "kept_text")
        .collect()
    )
    assert kept_text_by_id == {
        1: passage,
        2: "Before\tthis:\nand  after.",
        3: rows[2].text,
    }


@pytest.mark.parametrize("partitions", [1, 3])
def test_partial_hash_collision_does_not_hide_duplicates(spark, partitions):
    # The hashes of these two synthetic windows share 48 bits and map to the same bucket.
    first, second = (
        f"a b c d e f g h i j k l w{suffix}" for suffix in (18614130, 36974617)
    )
    docs_df = create_documents_df(
        spark, [Doc(1, first), Doc(2, second), Doc(3, second)]
    ).repartitionByRange(partitions, "doc_id")
    assert [
        row.n_removed
        for row in remove_repeated_passages(docs_df).orderBy("doc_id").collect()
    ] == [0, 0, 13]


def test_links_only_keys_that_match_on_all_components():
    keys = np.array([[9, 2, 3], [1, 9, 3], [1, 2, 9], [1, 2, 3], [1, 2, 3]], "<u4")
    is_first, links = _link_to_first_occurrence(
        keys, np.array([[doc_id, 7] for doc_id in range(5)])
    )
    assert is_first.tolist() == [True] * 4 + [False] and links.tolist() == [[4, 3, 7]]


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []


def test_finds_match_across_factor_boundary():
    assert list(
        find_long_factors(b"a b c d e f".split(), [b"a b c d", b"c d e f"], 4)
    ) == [(0, 4), (2, 6)]


@settings(deadline=None, max_examples=300)
@given(
    words=word_list_strategy,
    blocks=st.lists(word_list_strategy, max_size=4),
    length=st.integers(1, 5),
)
def test_factors_are_longest_matches_and_cover_every_shared_window(
    words, blocks, length
):
    def occurs_in_blocks(start, end):
        return end <= len(words) and any(
            tuple(words[start:end]) in plain.sliding_windows(b, end - start)
            for b in blocks
        )

    factors = list(
        find_long_factors(words, [b" ".join(block) for block in blocks], length)
    )
    assert all(
        occurs_in_blocks(start, end) and not occurs_in_blocks(start, end + 1)
        for start, end in factors
    )
    expected = {
        start + offset
        for start in range(len(words))
        if occurs_in_blocks(start, start + length)
        for offset in range(length)
    }
    assert {
        position for start, end in factors for position in range(start, end)
    } == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 3, 70_000]),
            int64_strategy,
            int64_strategy,
            *[st.integers(0, 2**32 - 1)] * 3,
        )
    )
)
def test_pack_unpack_round_trip(entries):
    table = np.array(entries, np.int64).reshape(-1, 6)
    packed = pa.Table.from_batches(
        [pack_records(table[:, 0], table[:, 1:3], table[:, 3:])]
    )
    unpacked = zip(unpack_records(packed, 2).tolist(), unpack_keys(packed).tolist())
    assert [(*record, *key) for record, key in unpacked] == [
        entry[1:] for entry in sorted(entries, key=lambda e: e[0])
    ]
    assert packed["bucket"].to_pylist() == sorted({entry[0] for entry in entries})
