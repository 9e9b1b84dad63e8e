"""Tests that token counts match the encoded lengths from the tokenizers library's Unigram model."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from marketloom.llm import jobs
from marketloom.llm.token_counts import (
    PieceCounter,
    UnigramVocabulary,
    compile_vocabulary,
    with_token_count,
)
from tests.llm.corpus import (
    collect_and_assert_input_preserved,
    get_physical_plan,
    with_colliding_columns,
)


def make_token_counter(vocabulary):
    min_score = min(vocabulary.scores.values())
    reserved_pieces = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [
        *((piece, min_score) for piece in reserved_pieces),
        *vocabulary.scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    return lambda text: (
        len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids) if text else 0
    )


@pytest.fixture(scope="module")
def encoded_length():
    return make_token_counter(UnigramVocabulary.from_sentencepiece())


def test_edge_case_rows_match_tokenizer(odd, encoded_length):
    rows, docs_df = odd
    for row in collect_and_assert_input_preserved(
        with_token_count(with_colliding_columns(docs_df)), rows, ["n_tokens"]
    ):
        assert row["n_tokens"] == encoded_length(row["text"])


def test_job_matches_tokenizer_without_shuffle(
    spark, sample_dir, sample_documents, encoded_length
):
    result_df = jobs.unigram_token_counts(spark, sample_dir)
    assert dict(result_df.collect()) == {
        doc_id: encoded_length(row["text"]) for doc_id, row in sample_documents.items()
    }
    assert "Exchange" not in get_physical_plan(result_df)


def test_empty_input_returns_no_rows(no_documents):
    assert (
        with_token_count(no_documents, UnigramVocabulary({"a": -1.0})).collect() == []
    )


def test_tie_break_prefers_longer_last_piece():
    scores = {"▁": -1.0, "a": -1.0, "b": -5.0, "c": -1.0, "▁ab": -3.0, "bc": -2.0}
    assert (
        PieceCounter(**compile_vocabulary(UnigramVocabulary(scores))).count("abc") == 3
    )


@settings(deadline=None, max_examples=300)
@given(
    scores=st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    byte_fallback=st.booleans(),
    text=st.text("ab é😀", max_size=25),
)
def test_ties_and_unknown_characters_match_tokenizer(scores, byte_fallback, text):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert PieceCounter(**compile_vocabulary(vocabulary)).count(
        text
    ) == make_token_counter(vocabulary)(text)
