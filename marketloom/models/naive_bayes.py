"""Multinomial naive Bayes on word counts, with exact leave-one-out predictions.

The model is a table of word counts per label. Subtracting a document's own counts gives exactly the model trained
without it, so one pass yields out-of-sample predictions for both labelled and unlabelled documents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    size,
    struct,
    when,
)

from marketloom.operators.joins import skew_aware_join
from marketloom.runtime import materialize

_WORD = r"[\p{L}\p{N}]+"

# Sentinel token added once to every document. It provides document counts, and keeps each label a candidate even for
# documents that share no words with it.
_ALL_DOCS_TOKEN = ""


def predict_leave_one_out(
    docs: DataFrame, key_col: str, text_col: str, label_col: str, output_col: str
) -> DataFrame:
    """Return ``key_col``, ``label_col`` and, as ``output_col``, the label predicted from the *other* labelled docs."""
    words = regexp_extract_all(lower(text_col), lit(_WORD), 0)
    term_counts = materialize(
        # Keep each document's terms in one partition, so that its log-likelihood is summed before the shuffle.
        docs.repartition(key_col)
        .select(key_col, label_col, words.alias("words"))
        .withColumn("length", size("words"))
        .withColumn("word", explode(array_append("words", _ALL_DOCS_TOKEN)))
        .groupBy(key_col, label_col, "length", "word")
        .agg(count("*").alias("uses"))
    )
    is_word = col("word") != _ALL_DOCS_TOKEN
    train_df = term_counts.filter(col(label_col).isNotNull()).select(
        col(label_col).alias("candidate"), "word", "uses"
    )
    word_counts = train_df.groupBy("word", "candidate").agg(
        F.sum("uses").alias("label_uses")
    )
    label_counts = train_df.groupBy("candidate").agg(
        count_if(~is_word).alias("label_texts"),
        F.sum(when(is_word, col("uses")).otherwise(0)).alias("label_words"),
    )
    vocab_size = term_counts.select("word").distinct().count()

    # With add-one smoothing, a word unseen for a label contributes log(1) = 0, so only shared words are joined.
    is_own_label = col(label_col).eqNullSafe(col("candidate")).cast("int")
    term_score = when(
        is_word, col("uses") * log1p(col("label_uses") - is_own_label * col("uses"))
    ).otherwise(0.0)
    shared_terms = skew_aware_join(term_counts, word_counts, ["word"])
    candidate_scores = shared_terms.groupBy(
        key_col, label_col, "length", "candidate"
    ).agg(F.sum(term_score).alias("evidence"))

    other_doc_count = col("label_texts") - is_own_label
    other_word_count = col("label_words") - is_own_label * col("length")
    score = (
        log(other_doc_count)
        + col("evidence")
        - col("length") * log(other_word_count + vocab_size)
    )
    predictions = (
        skew_aware_join(candidate_scores, label_counts, ["candidate"])
        .filter(other_doc_count > 0)
        .groupBy(key_col)
        .agg(min_by("candidate", struct(-score, "candidate")).alias(output_col))
    )
    return (
        term_counts.filter(~is_word)
        .select(key_col, label_col)
        .join(predictions, key_col, "left")
    )
