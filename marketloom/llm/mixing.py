"""Resample sources to target weights with Pareto order sampling (Rosen, 1997), using only built-in Spark functions.

To upsample a source by a factor of 2.4, each document gets two guaranteed copies. The remaining 0.4 is sampled without
replacement: documents are ranked by the odds of a random number divided by the odds of their inclusion probability,
and a predetermined number of the lowest-ranked documents is selected.

Targets are measured in words, and document sizes vary by orders of magnitude. Each source is therefore stratified by
document size, with a fixed sample size per stratum, which keeps the variance of the total low.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    map_from_arrays,
    nanvl,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from marketloom.llm.columns import pack_passthrough_columns, uniform_hash, word_count
from marketloom.llm.numbering import compute_bucket_offsets
from marketloom.operators.joins import skew_aware_join
from marketloom.operators.ordering import with_row_number
from marketloom.runtime import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_OUTPUT_COLUMNS = ["size", "source_size", "target", "copies"]
_STRATUM_KEYS = ["source", "stratum"]
_STRATA_PER_DOUBLING = 3
_MIN_PROBABILITY = 1e-9

# Round each stratum's sample size, starting with the longest documents, and carry the rounding error (in words)
# over to the next stratum.
_SAMPLE_SIZES_SQL = """
aggregate(
    strata,
    named_struct('owed', 0D, 'sizes', CAST(array() AS array<bigint>)),
    (done, next) -> transform(
        array(least(next.documents, greatest(0L, floor((done.owed + fraction * next.words) / next.drawn + 0.5)))),
        n -> named_struct(
            'owed', done.owed + fraction * next.words - if(n = next.documents, next.words, n * next.drawn),
            'sizes', array_append(done.sizes, n)))[0],
    done -> done.sizes)
"""


def plan_mix(
    docs: DataFrame,
    weights: Weights = (1, 2, 3),
    volume: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies``.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned round-robin
    to the sources in code point order, nulls last. A budget of ``volume`` times the corpus size is split by weight.
    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed to other sources.

    ``size`` defaults to the word count. Within a stratum, inclusion probabilities are proportional to ``preference``,
    which defaults to the size. Documents with a null or non-positive preference get the lowest priority.

    A null source is treated as its own source. Documents without words, including null texts, get no copies. Sampling
    is deterministic in ``seed``, id and size, so rows that match on these, such as duplicates, get the same result.

    Copy counts are integers, so rounding can miss a source's target by up to half of its longest document, and a
    single-document source may get no copies. Sampling adds an error of under 26% of the words sampled beyond the
    guaranteed copies, since sizes within a stratum differ by less than that. It averages out over many documents.
    """
    doc_size = greatest((word_count() if size is None else size).cast("bigint"), lit(0))
    sampling_weight = (
        lit(None) if preference is None else nanvl(preference.cast("double"), lit(0.0))
    )
    source_key = _source_key(col("source"))
    packed_df = pack_passthrough_columns(
        docs,
        _OUTPUT_COLUMNS,
        source=source_key,
        doc_id=col("doc_id"),
        size=doc_size,
        liking=sampling_weight,
    )
    sampling_cols = {
        "stratum": floor(log2(col("size") + 0.5) * _STRATA_PER_DOUBLING),
        "liking": greatest(
            col("size" if preference is None else "liking").cast("double"),
            lit(_MIN_PROBABILITY),
        ),
        "random": uniform_hash(lit(seed), "doc_id", "size"),
    }
    stratified_df = materialize(packed_df.drop("row")).withColumns(sampling_cols)

    strata_df = materialize(
        stratified_df.groupBy(*_STRATUM_KEYS).agg(
            count("*").alias("documents"),
            F.sum("size").alias("words"),
            _deterministic_sum(col("liking")).alias("all_liking"),
            (
                _deterministic_sum(col("liking") * col("size"))
                / _deterministic_sum(col("liking"))
            ).alias("drawn"),
        )
    )
    sources_df = strata_df.groupBy("source").agg(F.sum("words").alias("source_size"))
    allocation_df = materialize(
        _allocate_samples(
            strata_df,
            _with_targets(_with_weights(sources_df, weights), volume, max_copies),
        )
    )
    allocation_df = allocation_df.join(
        _find_rank_cutoffs(
            skew_aware_join(stratified_df, allocation_df, _STRATUM_KEYS)
        ),
        _STRATUM_KEYS,
        "left",
    )

    extra_copy = coalesce(_pareto_rank() <= col("last_rank"), lit(False)).cast("int")
    copies = when(
        col("size") > 0, least(col("certain") + extra_copy, lit(max_copies))
    ).otherwise(0)
    plan_df = skew_aware_join(
        packed_df.withColumns(sampling_cols), allocation_df, _STRATUM_KEYS
    )
    return plan_df.withColumn("copies", copies.cast("int")).select(
        "row.*", *_OUTPUT_COLUMNS
    )


def mix_sources(docs: DataFrame, weights: Weights = (1, 2, 3), **options) -> DataFrame:
    """Replicate each row by its ``copies`` count from ``plan_mix``, preserving its original columns and id."""
    optional_cols = {name: options.pop(name, None) for name in ("size", "preference")}
    input_cols = {
        "size": word_count(),
        **{name: value for name, value in optional_cols.items() if value is not None},
    }
    packed_df = pack_passthrough_columns(
        docs, [], doc_id=col("doc_id"), source=col("source"), **input_cols
    )
    plan_df = plan_mix(
        packed_df, weights, **options, **{name: col(name) for name in input_cols}
    )
    return plan_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _source_key(source: Column) -> Column:
    """Return a non-null join key that preserves the source sort order, with nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result, and therefore the sample, does not depend on row order."""
    return F.sum(value.cast("decimal(38, 9)")).cast("double")


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        source_keys = array(*(_source_key(lit(name)) for name in weights))
        weight_map = map_from_arrays(
            source_keys, lit([float(weight) for weight in weights.values()])
        )
        return sources_df.withColumn(
            "weight", zeroifnull(try_element_at(weight_map, "source"))
        )
    weight_index = ((col("row_position") - 1) % len(weights)).cast("int")
    weight_array = lit([float(weight) for weight in weights])
    return (
        with_row_number(sources_df, ["source"])
        .withColumn("weight", get(weight_array, weight_index))
        .drop("row_position")
    )


def _with_targets(sources_df: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Compute each ``target`` by water-filling: raise the size per unit of weight until no more sources are capped."""
    sources_df = materialize(sources_df)
    size_per_weight = 0.0
    weight = col("weight")
    max_size = (col("source_size") * max_copies).cast("double")
    while True:
        is_capped = weight * size_per_weight >= max_size
        remaining_budget = volume * F.sum("source_size") - max_copies * F.sum(
            when(is_capped, col("source_size")).otherwise(0)
        )
        next_size_per_weight = sources_df.agg(
            try_divide(remaining_budget, _deterministic_sum(when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources_df.select(
                "source",
                "source_size",
                least(weight * size_per_weight, max_size).alias("target"),
            )
        size_per_weight = next_size_per_weight


def _allocate_samples(strata_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Compute each stratum's guaranteed copies (``certain``) and ``sample_size``. A source has under 200 strata."""
    stratum_stats = struct(
        "stratum",
        "documents",
        "words",
        "all_liking",
        greatest("drawn", lit(1.0)).alias("drawn"),
    )
    source_strata_df = strata_df.groupBy("source").agg(
        sort_array(collect_list(stratum_stats), asc=False).alias("strata")
    )
    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    rates_df = source_strata_df.join(sources_df, "source").withColumns(
        {
            "certain": floor(sampling_rate),
            "fraction": sampling_rate - floor(sampling_rate),
        }
    )
    exploded_df = rates_df.withColumn("sample_size", expr(_SAMPLE_SIZES_SQL)).select(
        "source",
        "source_size",
        "target",
        "certain",
        inline(arrays_zip("strata", "sample_size")),
    )
    return exploded_df.select(
        "*", "strata.stratum", "strata.documents", "strata.all_liking"
    ).drop("strata")


def _pareto_rank() -> Column:
    """Return the random odds divided by the inclusion odds. Documents whose probability reaches 1 rank first."""
    raw_probability = col("sample_size") * col("liking") / col("all_liking")
    probability = least(
        greatest(raw_probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return (col("random") / (1 - col("random"))) / (probability / (1 - probability))


def _find_rank_cutoffs(df: DataFrame) -> DataFrame:
    """Find the exact rank cutoff (``last_rank``) of each stratum's sample without sorting the whole stratum.

    Log ranks follow a logistic distribution, so equal-width buckets hold a bounded fraction of the rows. Bucket counts
    locate the cutoff, and only that bucket is sorted. Both steps handle about sqrt(n) rows for a stratum of n rows.
    """
    group_cols = [*_STRATUM_KEYS, "sample_size"]
    ranked_df = df.filter("sample_size > 0").withColumn("last_rank", _pareto_rank())
    ranked_df = ranked_df.withColumn(
        "bucket", floor(log("last_rank") * sqrt("documents") / 8)
    )
    contains_cutoff = (
        "rows_before < sample_size AND sample_size <= rows_before + bucket_rows"
    )
    cutoff_buckets_df = compute_bucket_offsets(ranked_df, group_cols).filter(
        contains_cutoff
    )
    cutoff_buckets_df = cutoff_buckets_df.select(
        *_STRATUM_KEYS,
        "bucket",
        (col("sample_size") - col("rows_before")).alias("sample_size")
    )
    candidates_df = skew_aware_join(
        ranked_df.select(*_STRATUM_KEYS, "bucket", "last_rank"),
        cutoff_buckets_df,
        [*_STRATUM_KEYS, "bucket"],
    )
    return (
        compute_bucket_offsets(candidates_df, group_cols, "last_rank")
        .filter(contains_cutoff)
        .select(*_STRATUM_KEYS, "last_rank")
    )
