"""Test that the string-kernel classifier is accurate on held-out texts and matches dense kernel ridge regression."""

import random
import string
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from marketloom.llm import jobs
from marketloom.llm.language import NgramHasher, fit_language_model, with_language
from tests.llm.corpus import (
    LANGUAGES,
    Doc,
    collect_and_assert_input_preserved,
    create_documents_df,
    generate_text,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def model(odd):
    return fit_language_model(with_colliding_columns(odd[1]), landmarks=24)


def test_classifies_held_out_samples_accurately(spark, sample_dir, sample_documents):
    predictions = jobs.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(sample_documents)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == sample_documents[row.doc_id]["lang"]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd, tmp_path):
    relabelled_df = odd[1].withColumn(
        "lang", when(jobs.is_held_out(), "hidden").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.lang_pred
        for row in jobs.predicted_languages(spark, str(tmp_path)).collect()
    } == {*LANGUAGES, "und"}


def test_only_texts_without_letters_are_undetermined(odd, model):
    rows, docs_df = odd
    for row in collect_and_assert_input_preserved(
        with_language(with_colliding_columns(docs_df), model),
        rows,
        ["lang_pred", "score"],
    ):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (LANGUAGES if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter


def test_uses_full_text_and_scores_unseen_script_low(spark, model):
    rows = [
        Doc(1, f"{'the ' * 50_000} {generate_text(1, 300, 'east')}"),
        Doc(2, "これは学んだ言語のどれでもない文章です"),
    ]
    long_prefix_row, unseen_script_row = (
        with_language(create_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert long_prefix_row.lang_pred == "east" and long_prefix_row.score > 0.8
    assert unseen_script_row.score < 0.1


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = [
        Doc(n, generate_text(n, 15, lang), lang)
        for n, lang in enumerate(sorted(LANGUAGES) * 8)
    ]
    train_rows, test_rows = rows[:18], rows[18:]
    fitted_model = fit_language_model(
        create_documents_df(spark, train_rows),
        ridge=0.5,
        spectrum=NgramHasher(max_length=3, bits=20),
    )

    def extract_ngrams(text):
        normalized = (
            " "
            + " ".join(
                "".join(char if char.isalpha() else " " for char in text).split()
            )
            + " "
        )
        return {
            normalized[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(normalized) - size + 1)
        }

    def compute_kernel(left_docs, right_docs):
        ngram_pairs = [
            [
                (extract_ngrams(left.text), extract_ngrams(right.text))
                for right in right_docs
            ]
            for left in left_docs
        ]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in pairs]
                for pairs in ngram_pairs
            ]
        )

    coefficients = np.linalg.solve(
        compute_kernel(train_rows, train_rows) + np.eye(18) / 2,
        np.tile(np.eye(3), (6, 1)),
    )
    expected_scores = compute_kernel(test_rows, train_rows) @ coefficients
    predictions = (
        with_language(create_documents_df(spark, test_rows), fitted_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [row.lang for row in test_rows]
    assert [row.score for row in predictions] == pytest.approx(
        expected_scores.max(axis=1), abs=0.01
    )


def make_multilingual_docs(num_languages, docs_per_language):
    """Generate documents in synthetic languages, each with its own syllables drawn from a shared alphabet."""
    rows = []
    for lang_index in range(num_languages):
        rng = random.Random(lang_index)
        syllables = [
            "".join(rng.choices(string.ascii_lowercase, k=3)) for _ in range(12)
        ]
        for _ in range(docs_per_language):
            text = " ".join("".join(rng.choices(syllables, k=2)) for _ in range(30))
            rows.append(Doc(len(rows), text, f"l{lang_index:03}"))
    return rows


def test_pipeline_identifies_and_retains_hundreds_of_languages(spark):
    rows = make_multilingual_docs(300, 10)
    docs_df = create_documents_df(spark, rows).withColumn(
        "lang", when(~jobs.is_held_out(), col("lang"))
    )
    retained_rows = (
        corpus_pipeline.identify_languages(spark, docs_df, "")
        .select("doc_id", "lang")
        .collect()
    )
    assert (
        sum(lang == rows[doc_id].lang for doc_id, lang in retained_rows)
        == len(retained_rows)
        == len(rows)
    )


def test_learns_every_language_despite_low_limits_duplicates_and_numeric_texts(spark):
    rows = make_multilingual_docs(70, 3)
    numeric_rows = [Doc(1000 + n, str(n), rows[-1].lang) for n in range(2000)]
    fitted_model = fit_language_model(
        create_documents_df(spark, [*rows, *rows[:1] * 2000, *numeric_rows]),
        max_rows=10,
        landmarks=5,
    )
    assert fitted_model.languages == sorted({row.lang for row in rows})
    predictions = (
        with_language(create_documents_df(spark, rows), fitted_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [row.lang for row in rows]


def test_model_respects_max_bytes_and_learns_every_language(spark):
    rows = make_multilingual_docs(70, 5)
    docs_df = create_documents_df(spark, rows)
    fitted_model = fit_language_model(docs_df, max_bytes=2**19)
    assert fitted_model.weights.shape == (2**10, 70)
    assert all(
        row.lang_pred == row.lang
        for row in with_language(docs_df, fitted_model).collect()
    )
    with pytest.raises(ValueError, match="70 languages"):
        fit_language_model(docs_df, max_bytes=2**16)


def test_predicts_undetermined_without_training_labels(spark, no_documents, model):
    assert with_language(no_documents, model).collect() == []
    unlabelled_df = create_documents_df(
        spark, [Doc(1, "some text", None), Doc(2, "123")]
    )
    for train_df in (no_documents, unlabelled_df):
        predictions = with_language(
            unlabelled_df, fit_language_model(train_df)
        ).collect()
        assert [(row.lang_pred, row.score) for row in predictions] == [("und", 0.0)] * 2
