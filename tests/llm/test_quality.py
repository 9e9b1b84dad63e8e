"""Tests that the quality filter computes exact counts, keeps prose and rejects junk text."""

import math
import re
import string
from collections import Counter
from contextlib import nullcontext

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketloom.llm import jobs
from marketloom.llm.characters import DIGIT, LOWER, SPACE, class_table
from marketloom.llm.quality import fit_references, jensen_shannon_distance, with_quality
from tests.llm import plain
from tests.llm.corpus import (
    LANGUAGES,
    Doc,
    collect_and_assert_input_preserved,
    create_documents_df,
    generate_text,
    with_colliding_columns,
)
from tests.support.runs import as_if_large

_ADDED_COLUMNS = [
    *plain.compute_text_counts(""),
    "kept",
    "char_distance",
    "word_distance",
]


@pytest.fixture(scope="module")
def references(odd):
    return fit_references(with_colliding_columns(odd[1]))


def test_references_contain_common_words_per_language(references):
    references_by_lang = {row.lang: row for row in references.collect()}
    assert {lang: row.common_words for lang, row in references_by_lang.items()} == {
        lang: sorted(common_words) for lang, (common_words, _) in LANGUAGES.items()
    }
    assert sum(references_by_lang["plain"].word_shares) == pytest.approx(0.4, abs=0.01)


def test_class_shares_are_medians_regardless_of_partitioning(spark):
    texts = [generate_text(n, 60 + 10 * n) + " 7" * n for n in range(9)]
    docs_df = create_documents_df(
        spark, [Doc(n, text, "plain") for n, text in enumerate(texts)]
    )
    (single_partition,), (multi_partition,) = (
        fit_references(docs_df.repartition(count)).collect() for count in (1, 5)
    )
    assert single_partition == multi_partition
    for char_class, predicate in (
        (DIGIT, str.isdigit),
        (SPACE, str.isspace),
        (LOWER, str.islower),
    ):
        median = np.median([sum(map(predicate, text)) / len(text) for text in texts])
        assert single_partition.class_shares[char_class] == pytest.approx(
            median, abs=0.001
        )
    with pytest.raises(ValueError, match="min_word_share"):
        fit_references(docs_df, min_word_share=0)


def test_corpus_without_language_labels_uses_char_distance_only(spark):
    rows = [
        Doc(n, generate_text(n, 200, lang), None)
        for n, lang in enumerate([*LANGUAGES] * 3)
    ]
    docs_df = create_documents_df(
        spark, [*rows, Doc(99, generate_text(0, 200).upper(), None)]
    )
    results = with_quality(docs_df, fit_references(docs_df)).collect()
    assert [row.doc_id for row in results if not row.kept] == [99]
    assert {row.word_distance for row in results} == {None}


@pytest.mark.parametrize(
    ("label", "limits"),
    [(None, nullcontext), ("rare", nullcontext), ("rare", as_if_large)],
)
def test_missing_reference_falls_back_to_nearest_language(
    spark, references, label, limits
):
    # Synthetic prose, plus two deliberately corrupted variants: a keyword list and all caps.
    rows = []
    for lang in LANGUAGES:
        text = generate_text("nearest", 400, lang)
        for variant in (
            text,
            " ".join(word for word in text.split() if len(word) > 5),
            text.upper(),
        ):
            rows.append(Doc(len(rows), variant, lang))
    with limits(spark):
        labelled, unlabelled = (
            with_quality(create_documents_df(spark, docs), references)
            .orderBy("doc_id")
            .select(*_ADDED_COLUMNS)
            .collect()
            for docs in (rows, [row._replace(lang=label) for row in rows])
        )
    assert [row.kept for row in unlabelled] == [True, False, False] * len(LANGUAGES)
    assert all(
        row.char_distance is not None and row.word_distance > 0.3
        for row in unlabelled[1::3]
    )
    assert unlabelled[::3] == labelled[::3]


def reference_js_check(counts, shares, max_distance, min_count):
    """Return the Jensen-Shannon distance (from mixture entropy minus mean entropy) and whether the check passes."""
    if sum(counts) < min_count:
        return None, True
    observed, expected = (
        [value / sum(values) for value in values] for values in (counts, shares)
    )
    mixture_entropy, *entropies = (
        -sum(p * math.log2(p) for p in ps if p)
        for ps in (np.add(observed, expected) / 2, observed, expected)
    )
    divergence = mixture_entropy - sum(entropies) / 2
    return divergence**0.5, divergence <= max_distance**2 + (len(counts) - 1) / (
        4 * math.log(2) * sum(counts)
    )


def test_distances_and_verdicts_match_reference_implementation(spark, references):
    # Synthetic prose, deliberately corrupted by uppercasing or misspelling an increasingly long prefix.
    rows, char_classes = [], class_table()
    for lang in LANGUAGES:
        for length in (22, 60, 500):
            words = generate_text(length, length, lang).split()
            for cutoff in range(0, length + 1, length // 10):
                for prefix in (
                    map(str.upper, words[:cutoff]),
                    ("q" + word[1:] for word in words[:cutoff]),
                ):
                    rows.append(
                        Doc(len(rows), " ".join([*prefix, *words[cutoff:]]), lang)
                    )
    references_by_lang = {row.lang: row for row in references.collect()}
    verdict_counts = Counter()
    for row in with_quality(create_documents_df(spark, rows), references).collect():
        _, class_shares, common_words, word_shares = references_by_lang[row.lang]
        class_counts = Counter(char_classes[ord(character)] for character in row.text)
        char_check = reference_js_check(
            [class_counts[n] for n in range(len(class_shares))], class_shares, 0.18, 100
        )
        words = re.sub(
            f"[{re.escape(string.punctuation)}]", " ", row.text.lower()
        ).split()
        word_counts = [
            *map(words.count, common_words),
            sum(word not in common_words for word in words),
        ]
        word_check = reference_js_check(
            word_counts, [*word_shares, 1 - sum(word_shares)], 0.3, 50
        )
        assert (row.char_distance, row.word_distance) == pytest.approx(
            (char_check[0], word_check[0])
        )
        assert row.kept == (char_check[1] and word_check[1] and not row.base_failed)
        verdict_counts[char_check[1], word_check[1]] += 1
    assert (
        min(
            verdict_counts[True, True],
            verdict_counts[True, False],
            verdict_counts[False, True],
        )
        >= 5
    )


def test_counts_are_exact_for_edge_case_rows(odd, references):
    rows, docs_df = odd
    for row in collect_and_assert_input_preserved(
        with_quality(with_colliding_columns(docs_df), references), rows, _ADDED_COLUMNS
    ):
        assert row.items() >= plain.compute_text_counts(row["text"]).items()
        assert row["kept"] == (not row["base_failed"] and row["doc_id"] != 168)


def test_histogram_checks_reject_junk_text(spark, references):
    # Synthetic prose, deliberately corrupted to resemble junk pages.
    words = generate_text("junk", 400).split()
    rare_words = [word for word in words if len(word) > 5]
    cases = [
        (" ".join(words), "plain", True),
        (generate_text(1, 200, "east"), "east", True),
        (" ".join(rare_words[:25]), "plain", True),
        (" ".join(words), "unheard", True),
        (" ".join(words).upper(), "unheard", False),
        (" ".join(rare_words), "unheard", False),
        (" ".join(words).upper(), "plain", False),
        ("### ".join(words), "plain", False),
        (" | ".join(rare_words), "plain", False),
        (" ".join(rare_words), "plain", False),
        (generate_text(1, 200, "east"), "plain", False),
    ]
    docs_df = create_documents_df(
        spark, [Doc(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases)]
    )
    results = with_quality(docs_df, references).orderBy("doc_id").collect()
    assert [row.kept for row in results] == [
        expected_kept for _, _, expected_kept in cases
    ]
    assert not any(row.base_failed for row in results)
    assert (
        results[2].word_distance is None
        and results[3].char_distance == results[0].char_distance
    )


def test_job_matches_labelled_samples(spark, sample_dir, sample_documents):
    results_by_id = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, row in sample_documents.items():
        assert (
            results_by_id[doc_id].asDict().items()
            >= plain.compute_text_counts(row["text"]).items()
        )
    kept_by_label = {0: [], 1: []}
    for label in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist():
        if not results_by_id[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(results_by_id[label["doc_id"]].kept)
    assert np.mean(kept_by_label[1]) >= 0.99 and np.mean(kept_by_label[0]) <= 0.1


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    shares = np.array([0.5, 0.5, 0])
    assert jensen_shannon_distance(np.array([7, 7, 0]), shares) == 0
    assert jensen_shannon_distance(np.array([0, 0, 3]), shares) == 1
    assert jensen_shannon_distance(np.array([1, 0, 0]), shares) == pytest.approx(
        (1.5 - 0.75 * math.log2(3)) ** 0.5
    )


def test_empty_input_returns_no_references_or_rows(no_documents):
    references = fit_references(no_documents)
    assert (
        references.collect() == with_quality(no_documents, references).collect() == []
    )
