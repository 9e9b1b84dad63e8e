"""Text quality filters based on simple counts and on histogram distance from a per-language reference.

Prose in a given language has a nearly constant distribution of character classes (letters, capitals, spaces, symbols)
and of common words. Lists, all-caps text, markup and keyword stuffing do not. Both histograms are compared with
references fitted on the corpus itself, using the Jensen-Shannon distance: 0 (identical) to 1 (disjoint).
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from marketloom.llm.characters import CHARACTER_CLASSES, class_table, to_code_points
from marketloom.llm.columns import (
    pack_passthrough_columns,
    iter_column_chunks,
    text_bytes,
    with_row_udf_columns,
)
from marketloom.llm.windows import hash_windows
from marketloom.operators.joins import Facts
from marketloom.operators.records import top_n_per_key
from marketloom.runtime import MAX_BROADCAST_BYTES, get_limit, materialize

_OUTPUT_TYPES = {
    **dict.fromkeys(
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        "bigint",
    ),
    **dict.fromkeys(["base_failed", "kept"], "boolean"),
    **dict.fromkeys(["char_distance", "word_distance"], "double"),
}
_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_COUNT_FLUSH_THRESHOLD = 400_000

# `tally` identifies a per-language counter: word counts, total words, or texts per share bin of one character class.
_COUNT_SCHEMA = "lang string, tally int, item string, uses bigint"
_COUNT_ARROW_SCHEMA = pa.schema(
    {"lang": pa.string(), "tally": pa.int32(), "item": pa.string(), "uses": pa.int64()}
)
_WORDS, _ALL_WORDS = -1, -2
# Shares are binned by square root for finer resolution near zero, where the distance is most sensitive.
_SHARE_BINS = 1000
# Top words are pre-filtered in this many groups so that a large language does not skew onto a single task.
_TASK_GROUPS = 64

# A language's character class shares, space-separated common words, and the shares of those words.
_Reference = tuple[list[float] | None, bytes | None, list[float] | None]
_REFERENCE_TYPES = {
    "class_shares": "array<double>",
    "common_words": "binary",
    "word_shares": "array<double>",
}
_MIN_BLOCK_BYTES = 512


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    are in repeated windows. Otherwise it fails if a distance exceeds its limit. Histograms with fewer than
    ``guard_chars`` characters or ``guard_words`` words are too noisy to check; for larger ones, the limits are widened
    to allow for sampling noise.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_char_distance: float = 0.18
    max_word_distance: float = 0.3
    guard_chars: int = 100
    guard_words: int = 50

    def fails_outright(self, num_words: int, num_repeated: int) -> bool:
        """Return whether a text is too short or too repetitive."""
        return (
            num_words < self.min_words
            or 100 * num_repeated > self.max_repeat_percent * num_words
        )


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    min_word_share: float = 0.004,
    min_documents: int = 5,
) -> DataFrame:
    """Fit a reference per ``lang`` on the texts that pass the base rules, requiring at least ``min_documents`` of them.

    ``class_shares`` are medians across texts, so they are robust to outliers, and are accurate to 0.001.
    ``common_words`` are counted exactly and each make up at least ``min_word_share`` of the language's words, which
    bounds their number; ``word_shares`` holds their shares. Texts with a null language may be in any language, so they
    contribute class shares but no words. The input is scanned once, and the result is independent of partitioning.
    """
    if not 0 < min_word_share <= 1:
        raise ValueError("min_word_share must be above 0 and at most 1")
    texts = docs.select(col("lang").cast("string"), text_bytes().alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_feature_batches, rules, class_table()), _COUNT_SCHEMA
    )
    totals = partial_counts.groupBy("lang", "tally", "item").agg(
        F.sum("uses").alias("uses")
    )
    # Large enough to retain every bin of a character class and every word that could be common.
    top_n = max(_SHARE_BINS, math.ceil(1 / min_word_share))
    counter_id = col("tally")
    item_count = col("uses")
    group_keys = ["lang", "tally", "group"]
    grouped = totals.withColumn("group", spark_partition_id() % _TASK_GROUPS)
    top_items = top_n_per_key(
        grouped, group_keys, [desc("uses"), "item"], top_n, "place"
    )
    # Safe for any grouping: a word's share within its group is at least its share of the whole language.
    top_items = top_items.withColumn(
        "in_group",
        try_divide(item_count, F.sum(item_count).over(Window.partitionBy(*group_keys))),
    )
    top_items = top_items.filter(
        (counter_id != _WORDS) | (col("in_group") >= min_word_share)
    )

    window = Window.partitionBy("lang", "tally")
    binned = top_items.withColumn(
        "share",
        (when(counter_id >= 0, col("item")).cast("int") / (_SHARE_BINS - 1)) ** 2,
    )
    flagged = binned.withColumn(
        "is_past_half",
        2 * F.sum(item_count).over(window.orderBy("share"))
        >= F.sum(item_count).over(window),
    )
    upper_shares = when(col("is_past_half"), col("share"))
    medians = (
        F.min(when(counter_id == class_id, upper_shares))
        for class_id in range(len(CHARACTER_CLASSES))
    )
    lang_stats = flagged.groupBy("lang").agg(
        F.sum(when(counter_id == 0, item_count)).alias("texts"),
        F.sum(when(counter_id == _ALL_WORDS, item_count)).alias("words"),
        array(*medians).alias("class_shares"),
        sort_array(
            collect_list(when(counter_id == _WORDS, struct("item", "uses")))
        ).alias("leading"),
    )
    common_words = F.filter(
        "leading", lambda word: word["uses"] / col("words") >= min_word_share
    )
    eligible = lang_stats.filter(col("texts") >= min_documents).withColumn(
        "common", when(size(common_words) > 0, common_words)
    )
    word_shares = transform("common.uses", lambda count: count / col("words")).alias(
        "word_shares"
    )
    return materialize(
        eligible.select(
            "lang",
            "class_shares",
            col("common.item").alias("common_words"),
            word_shares,
        )
    )


def with_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text counts, the ``base_failed`` and ``kept`` flags, ``char_distance`` and ``word_distance``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (occurrences of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in windows that
    occur more than once in the text). Null and empty texts get zero for every count and fail.

    Each text is compared with the reference for its ``lang``. If ``lang`` is null or too rare to have a reference, the
    nearest language by both distances is used, or the reference for unlabelled texts if no language has one. For that
    search, the references are broadcast in size-limited blocks. A distance is null, and does not reject the text, if
    the text is too short or there is no reference. A distance equal to its limit passes.
    """
    lang = col("lang").cast("string")
    text = col("text")
    is_unmatched = col("is_stray")
    classes = class_table()
    encoded_refs = references.withColumn(
        "common_words", array_join("common_words", " ").cast("binary")
    )
    stored_refs = Facts.store(
        encoded_refs.select(lang, *_REFERENCE_TYPES), F.count("lang")
    )
    df = stored_refs.join(
        pack_passthrough_columns(docs, _OUTPUT_TYPES, lang=lang, text=text_bytes()),
        ["lang"],
        "left",
    )
    df = df.withColumn("is_stray", col("class_shares").isNull())
    ref_cols = list(map(col, _REFERENCE_TYPES))

    *earlier_blocks, last_block = _broadcast_in_blocks(
        stored_refs.part(
            *_REFERENCE_TYPES,
            where=lang.isNotNull() if stored_refs.measures[0] else None,
        )
    )
    if earlier_blocks:
        unmatched_df = df.filter(is_unmatched)
        for block in earlier_blocks:
            update_nearest = partial(_update_nearest_reference, classes, block)
            unmatched_df = materialize(
                with_row_udf_columns(
                    unmatched_df,
                    _to_ddl(_REFERENCE_TYPES),
                    update_nearest,
                    text,
                    *ref_cols,
                )
            )
        df = df.filter(~is_unmatched).unionByName(unmatched_df)
    evaluate = partial(_evaluate_quality, rules, classes, last_block)
    return with_row_udf_columns(
        df, _to_ddl(_OUTPUT_TYPES), evaluate, is_unmatched, text, *ref_cols
    ).select("row.*", *_OUTPUT_TYPES)


def jensen_shannon_distance(counts: np.ndarray, shares: np.ndarray) -> float:
    """Return the square root of the base-2 Jensen-Shannon divergence between a histogram and a distribution."""
    probs = np.stack([counts / counts.sum(), shares / shares.sum()])
    ratios = np.divide(
        2 * probs, probs.sum(axis=0), out=np.ones_like(probs), where=probs > 0
    )
    return math.sqrt(max((probs * np.log2(ratios)).sum() / 2, 0))


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def _broadcast_in_blocks(references: Facts) -> Iterator[Broadcast]:
    df = references.rows
    num_blocks = (
        references.size // max(get_limit(df, MAX_BROADCAST_BYTES), _MIN_BLOCK_BYTES) + 1
    )
    for block_id in range(num_blocks):
        block = df.filter(
            pmod(xxhash64(*_REFERENCE_TYPES), lit(num_blocks)) == block_id
        ).collect()
        yield df.sparkSession.sparkContext.broadcast(
            sorted(map(tuple, block), key=repr)
        )


def _count_repeated_words(words: list[bytes], window_size: int) -> int:
    hashes = hash_windows(words, window_size)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    first_starts = {}
    repeat_mask = bytearray(len(words))
    for start in np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist():
        first = first_starts.setdefault(
            b" ".join(words[start : start + window_size]), start
        )
        if first != start:
            repeat_mask[first : first + window_size] = repeat_mask[
                start : start + window_size
            ] = (b"\1" * window_size)
    return repeat_mask.count(1)


def _extract_normalized_words(text: bytes) -> list[bytes]:
    return text.decode().lower().encode().translate(_PUNCTUATION_TO_SPACES).split()


def _count_character_classes(classes: np.ndarray, text: bytes) -> np.ndarray:
    return np.bincount(
        classes.take(to_code_points(text.decode())), minlength=len(CHARACTER_CLASSES)
    )


def _passes_base_rules(rules: QualityRules, text: bytes) -> bool:
    words = text.split()
    return bool(words) and not rules.fails_outright(
        len(words), _count_repeated_words(words, rules.repeat_window)
    )


def _count_feature_batches(
    rules: QualityRules, classes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for a partition's texts that pass the base rules, flushing when the counters grow large."""
    counters = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        while counters:
            (lang, counter_id), counter = counters.popitem()
            columns = [
                [lang] * len(counter),
                [counter_id] * len(counter),
                list(counter),
                list(counter.values()),
            ]
            yield pa.record_batch(columns, schema=_COUNT_ARROW_SCHEMA)

    for chunk in (
        chunk for batch in batches for chunk in iter_column_chunks(*batch.columns)
    ):
        class_counts = defaultdict(list)
        for lang, text in zip(*chunk):
            if not _passes_base_rules(rules, text):
                continue
            class_counts[lang].append(_count_character_classes(classes, text))
            if lang is not None:
                words = _extract_normalized_words(text)
                counters[lang, _WORDS].update(words)
                counters[lang, _ALL_WORDS][""] += len(words)
        for lang, counts in class_counts.items():
            sqrt_shares = np.sqrt(counts / np.sum(counts, axis=1, keepdims=True))
            for class_id, bins in enumerate(
                np.rint(sqrt_shares.T * (_SHARE_BINS - 1)).astype(int).tolist()
            ):
                counters[lang, class_id].update(map(str, bins))
        if sum(map(len, counters.values())) >= _COUNT_FLUSH_THRESHOLD:
            yield from flush()
    yield from flush()


def _check_distance(
    counts: np.ndarray, shares: list[float] | None, limit: float, min_samples: int
) -> tuple[float | None, bool]:
    """Return the distance between a histogram and its reference, and whether it is within the limit."""
    if not any(shares or ()) or counts.sum() < max(min_samples, 1):
        return None, True
    distance = jensen_shannon_distance(counts, np.array(shares))
    # Expected divergence of a sample of this size drawn from the reference distribution itself.
    sampling_noise = (len(counts) - 1) / (8 * math.log(2) * counts.sum())
    return distance, bool(distance**2 <= limit**2 + 2 * sampling_noise)


def _build_word_histograms(
    uses: Counter, reference: _Reference
) -> tuple[np.ndarray, list[float] | None]:
    """Return a text's common-word counts and the matching reference shares. The last bin holds all other words."""
    _, common_words, shares = reference
    common_counts = [uses.get(word, 0) for word in (common_words or b"").split()]
    return np.array([*common_counts, uses.total() - sum(common_counts)]), shares and [
        *shares,
        max(1 - sum(shares), 0),
    ]


def _combined_divergence(
    class_counts: np.ndarray, uses: Counter, reference: _Reference
) -> float:
    """Return the sum of a text's character and word divergences from a reference, with no minimum text length."""
    pairs = (class_counts, reference[0]), _build_word_histograms(uses, reference)
    valid_pairs = [
        (counts, np.array(shares))
        for counts, shares in pairs
        if counts.any() and any(shares or ())
    ]
    return sum(jensen_shannon_distance(*pair) ** 2 for pair in valid_pairs)


def _find_nearest_reference(
    class_counts: np.ndarray, uses: Counter, languages: Broadcast, so_far: _Reference
) -> _Reference:
    candidates = languages.value if so_far[0] is None else [so_far, *languages.value]
    return min(
        candidates,
        key=partial(_combined_divergence, class_counts, uses),
        default=so_far,
    )


def _update_nearest_reference(
    classes: np.ndarray, languages: Broadcast, text: bytes, *so_far
) -> _Reference:
    return _find_nearest_reference(
        _count_character_classes(classes, text),
        Counter(_extract_normalized_words(text)),
        languages,
        so_far,
    )


def _evaluate_quality(
    rules: QualityRules,
    classes: np.ndarray,
    languages: Broadcast,
    is_stray: bool,
    text: bytes,
    *reference,
) -> tuple:
    words = text.split()
    class_counts = _count_character_classes(classes, text)
    word_chars = int(class_counts.sum()) - (
        len(text) - len(text.translate(None, _WHITESPACE))
    )
    num_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    num_repeated = _count_repeated_words(words, rules.repeat_window)
    base_failed = rules.fails_outright(len(words), num_repeated)

    word_freqs = Counter(_extract_normalized_words(text))
    if is_stray:
        reference = _find_nearest_reference(
            class_counts, word_freqs, languages, reference
        )
    word_counts, word_shares = _build_word_histograms(word_freqs, reference)
    char_distance, chars_ok = _check_distance(
        class_counts, reference[0], rules.max_char_distance, rules.guard_chars
    )
    word_distance, words_ok = _check_distance(
        word_counts, word_shares, rules.max_word_distance, rules.guard_words
    )

    counts = (
        len(words),
        word_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
    )
    return (
        *counts,
        base_failed,
        not base_failed and chars_ok and words_ok,
        char_distance,
        word_distance,
    )
