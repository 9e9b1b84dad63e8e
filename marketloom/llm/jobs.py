"""Jobs that run each corpus operator on the ``documents``, ``pages`` or ``embeddings`` table in an input directory.

Jobs report on every row. They output digests instead of texts and token ids, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from marketloom.llm import url_filter
from marketloom.llm.batches import in_small_batches, small_batches
from marketloom.llm.filter_audit import (
    audit_filters,
    with_duplicate_flag,
    with_text_metrics,
)
from marketloom.llm.language import fit_language_model, with_language
from marketloom.llm.mixing import plan_mix
from marketloom.llm.packing import assign_pieces_to_sequences, tokenize_into_pieces
from marketloom.llm.quality import fit_references, with_quality
from marketloom.llm.secret_scan import NOVEL_KIND, PATTERN_KINDS, with_secrets
from marketloom.llm.segmentation import fit_word_model
from marketloom.llm.sharding import assign_shards
from marketloom.llm.simhash import compute_simhash_groups
from marketloom.llm.substrings import remove_repeated_passages
from marketloom.llm.token_counts import with_token_count
from marketloom.llm.url_filter import ABUSE_WORDS
from marketloom.llm.url_rules import ALLOW, BLOCK, Rule, Rules
from marketloom.llm.vector_search import find_nearest_neighbours
from marketloom.operators.joins import skew_aware_join
from marketloom.runtime import materialize
from marketloom.sources.tables import table_path

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word-shingle SimHash and its connected component's minimum id (Hamming distance <= 4)."""
    with small_batches(spark):
        groups_df = compute_simhash_groups(
            _read_documents(spark, data_dir), shingle_words=4, max_distance=4
        )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def kd_tree_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot. A ``law`` of ``bytes`` indicates that shards are balanced by size."""
    return assign_shards(_read_documents(spark, data_dir), shards).select(
        "doc_id",
        "size",
        crc32(coalesce(col("text").cast("binary"), lit(b""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


@in_small_batches
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words seen in earlier documents; return word counts and a digest of the remaining text."""
    deduped_df = remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_words=13
    )
    normalized_text = trim(
        regexp_replace(
            coalesce("kept_text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling through 1, 2, 3 and at most three copies."""
    plan_df = plan_mix(
        _read_documents(spark, data_dir).select("doc_id", "text", "source"),
        (1, 2, 3),
        max_copies=3,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


@in_small_batches
def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, using the default vocabulary as a unigram model."""
    return with_token_count(_read_documents(spark, data_dir)).select(
        "doc_id", "n_tokens"
    )


@in_small_batches
def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, counts by kind, and a digest of the pattern-matched spans.

    A pattern's span covers the full match, so for an assignment it includes both the name and the value.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_secrets(
        _read_documents(spark, data_dir), whole_assignments=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_spans(NOVEL_KIND)).cast("bigint").alias("n_novel"),
    )


@in_small_batches
def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% ``held_out`` split."""
    docs_df = _read_documents(spark, data_dir).withColumn("held_out", is_held_out())
    model = fit_language_model(docs_df.filter(~col("held_out")))
    return with_language(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, capacity: int = 2048
) -> DataFrame:
    """Pack tokenized documents into training sequences; return each piece's position and a checksum of its token ids."""
    pieces_df = tokenize_into_pieces(
        _read_documents(spark, data_dir), capacity, end_id=0
    )
    with small_batches(spark):
        return assign_pieces_to_sequences(
            pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
        )


@in_small_batches
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language's reference histograms, and keep/drop decision."""
    docs_df = _read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return with_quality(docs_df, fit_references(docs_df)).drop("text", "lang")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest neighbours in ``embeddings`` for each vector whose id is divisible by 100."""
    embeddings_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.filter(col("vec_id") % 100 == 0), k
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Rules = URL_RULES
) -> DataFrame:
    """Allow or block each row of ``pages`` by its matching URL rule, falling back to a classifier on the URL's words.

    The word segmentation model is fitted on the pages' visible text. The classifier is trained on all URLs, with those
    whose host contains one of the ``ABUSE_WORDS`` labelled as blocked.
    """
    pages_df = spark.read.parquet(table_path(data_dir, "pages"))
    word_model = fit_word_model(
        pages_df.select(url_filter.extract_visible_text(col("html")).alias("text")),
        ABUSE_WORDS,
    )
    urls_df = materialize(
        url_filter.with_url_words(pages_df.select("page_id", "url"), word_model).drop(
            "url"
        )
    )
    verdicts_df = url_filter.with_url_verdict(
        urls_df,
        url_filter.fit_url_classifier(urls_df, url_filter.host_contains_any()),
        rules,
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "score", "host_words"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit five filters per source in every order, including how many removed documents are labelled good or toxic.

    The filters remove texts that are short (A), repetitive (B), heavily capitalized (C), contain symbols (D), or are
    exact duplicates (E).
    """
    docs_df = _read_documents(spark, data_dir).select("doc_id", "source", "text")
    metrics_df = materialize(with_text_metrics(docs_df).drop("text"))
    loss_conditions = {
        "good_lost": col("quality") == 1,
        "toxic_lost": col("toxic") == 1,
    }
    labels = spark.read.parquet(table_path(data_dir, "labels")).groupBy("doc_id")
    labels = labels.agg(
        *(bool_or(condition).alias(name) for name, condition in loss_conditions.items())
    )
    filters = {
        "A": col("n_words") < 200,
        "B": 100 * col("n_distinct_words") < 50 * col("n_words"),
        "C": 100 * col("n_capitals") > 2 * col("n_code_points"),
        "D": col("has_symbol"),
        "E": col("is_copy"),
    }
    labelled_df = skew_aware_join(
        with_duplicate_flag(metrics_df), labels, ["doc_id"], "left"
    )
    return audit_filters(
        labelled_df,
        filters,
        col("source"),
        {name: col(name) for name in loss_conditions},
        separator="",
    )


def is_held_out() -> Column:
    """Flag the deterministic 25% of documents excluded from language model training and used to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))
