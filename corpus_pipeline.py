"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input directory. Its result is written to Parquet
and read back, which truncates the lineage between stages, so losing an executor only reruns that executor's tasks.

Every stage except the last returns the ``documents`` columns and drops any others. Texts are never truncated. Empty
input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from marketloom import files
from marketloom.llm.batches import in_small_batches, small_batches
from marketloom.llm.language import (
    UNDETERMINED_LANGUAGE,
    fit_language_model,
    with_language,
)
from marketloom.llm.mixing import mix_sources
from marketloom.llm.packing import (
    assemble_sequences,
    assign_pieces_to_sequences,
    tokenize_into_pieces,
)
from marketloom.llm.secret_scan import redact_secrets
from marketloom.llm.simhash import drop_near_duplicates
from marketloom.runtime import build_session, get_working_dir
from marketloom.sinks.tables import publish
from marketloom.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A text scoring below this threshold matches none of the model's languages.
MIN_LANGUAGE_SCORE = 0.1


@in_small_batches
def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters or match no known language, and fill in missing ``lang`` values.

    The model is trained on all of the input's ``lang`` labels, including rare ones. If there are no labels, every text
    containing a letter is kept. Duplicate rows are treated identically.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_identified = (col("lang_pred") != UNDETERMINED_LANGUAGE) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    identified_df = with_language(docs, model).filter(is_identified)
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of exact or near duplicates.

    Null, empty and blank texts count as duplicates of each other. Identical rows are reduced to one.
    """
    with small_batches(spark):
        return drop_near_duplicates(
            docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
        )


@in_small_batches
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``.

    No rows are dropped. Rows without secrets, including those with null or empty text, are unchanged.
    """
    redacted_df = redact_secrets(docs.select(*DOCUMENT_COLUMNS))
    n_chars = when(col("n_secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3, returning one row per sampled copy under the original id.

    Null, empty and blank texts contribute no words and are never sampled. A null source is treated as its own source.
    Duplicate rows are treated identically.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), (1, 2, 3), max_copies=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences, returning each piece with its token ids and position.

    A null or empty text produces only the end token. Duplicate rows are each packed separately.
    """
    with small_batches(spark):
        return assign_pieces_to_sequences(
            tokenize_into_pieces(docs, capacity=2048), capacity=2048
        ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Stage outputs are written under ``output_dir``, or by default under a new directory in ``spark.checkpoint.dir``.
    Stages already completed in ``output_dir`` are skipped, so an interrupted run can resume. Use a new output directory
    when the input changes.
    """
    working_dir = get_working_dir(spark, output_dir).rstrip("/")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        attempts = [
            f"{working_dir}/{name}/{child}"
            for child in sorted(files.list_directory(spark, f"{working_dir}/{name}"))
        ]
        path = next(
            (
                attempt
                for attempt in attempts
                if files.has_success_marker(spark, attempt)
            ),
            None,
        )
        if path is None:
            path = f"{working_dir}/{name}/attempt-{len(attempts) + 1}"
            with small_batches(spark):
                stage(spark, docs, sf_dir).write.options(
                    **files.SUCCESS_MARKER_OPTIONS
                ).parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the ``sequences`` table alongside the stage outputs."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder to write to, and to resume from"
    )
    arguments = parser.parse_args(argv)
    pieces_df = run(build_session("corpus pipeline"), arguments.input, arguments.output)
    publish(assemble_sequences(pieces_df), arguments.output, "sequences")


if __name__ == "__main__":
    main()
