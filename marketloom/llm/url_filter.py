"""URL filtering with allow/block rules, falling back to a classifier over the words in the URL.

Rule lists only cover known hosts, but similar new hosts can be recognised by segmenting their names into words. A
multinomial naive Bayes classifier is trained on labelled URLs to weight each host and path word as evidence for
blocking. As with the word model, its weights are a DataFrame that is joined and never collected to the driver.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    translate,
    try_url_decode,
    when,
    zeroifnull,
)

from marketloom.functions.arrays import constant_array
from marketloom.llm.columns import pack_passthrough_columns, text_digest, sanitize_text
from marketloom.llm.segmentation import (
    LOG_SCALE,
    WordModel,
    scaled_log,
    extract_letter_runs,
    segment_names,
)
from marketloom.llm.url_rules import ALLOW, BLOCK, Rules, with_matched_rule
from marketloom.operators.joins import skew_aware_join
from marketloom.runtime import materialize, materialize_with_metrics

# Hostname keywords typical of the site categories that blocklists commonly cover.
ABUSE_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("ads", "adserver", "banners", "popups"),
    *("bets", "betting", "casino", "jackpot", "poker"),
    *("cialis", "pills", "steroids", "viagra"),
    *("keygen", "malware", "phishing", "spam", "warez"),
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^>]*+>?|&#?\w++;"
)
_URL_PARTS = ("host", "path")


@dataclass(frozen=True)
class UrlClassifier:
    """Naive Bayes model of the log odds of blocking: a ``prior`` plus a ``weight`` per (``part``, ``word``)."""

    weights: DataFrame
    prior: int


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles, comments, tags and entities from HTML. Approximate, but sufficient for word counts."""
    return regexp_replace(sanitize_text(html), _MARKUP_PATTERN, " ")


def with_url_words(pages: DataFrame, model: WordModel) -> DataFrame:
    """Parse each ``url`` into ``host`` and ``path``, and segment them into ``host_words`` and ``path_words``.

    The host follows the first ``://``, with ASCII letters lowercased; the path runs from there to any ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. Digits and punctuation act only as word separators, so URLs
    that differ only in those characters are deduplicated and segmented once.
    """
    url = sanitize_text(col("url"))
    output_cols = [*_URL_PARTS, "host_words", "path_words"]
    host = translate(
        regexp_extract(url, _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    packed = pack_passthrough_columns(
        pages, output_cols, host=host, path=regexp_extract(url, _URL_PATTERN, 2)
    )
    decoded_path = sanitize_text(coalesce(try_url_decode("path"), "path"))
    packed = packed.withColumn(
        "names",
        array(extract_letter_runs(col("host")), extract_letter_runs(decoded_path)),
    )

    letter_runs = materialize(_explode_distinct_url_parts(packed, col("names"), "name"))
    segmented = skew_aware_join(
        letter_runs,
        segment_names(letter_runs.select("name").distinct(), model),
        ["name"],
    )

    def collect_words(part: str) -> Column:
        sorted_runs = sort_array(
            collect_list(when(col("part") == part, struct("place", "words")))
        )
        return flatten(sorted_runs["words"]).alias(f"{part}_words")

    words_by_key = segmented.groupBy("spelling").agg(*map(collect_words, _URL_PARTS))
    joined = skew_aware_join(
        packed.withColumn("spelling", _url_parts_key(col("names"))),
        words_by_key,
        ["spelling"],
        "left",
    )
    return joined.select(
        "row.*",
        *_URL_PARTS,
        *(coalesce(name, array()).alias(name) for name in output_cols[2:]),
    )


def host_contains_any(words: Sequence[str] = ABUSE_WORDS) -> Column:
    """Check whether ``host_words`` contains any of ``words``. Useful as a weak label when no labelled URLs exist."""
    return arrays_overlap("host_words", constant_array(words, "string"))


def fit_url_classifier(
    examples: DataFrame, is_blocked: Column, smoothing: float = 1.0
) -> UrlClassifier:
    """Train on the ``with_url_words`` rows where ``is_blocked`` is not null, including duplicate rows.

    Additive smoothing adds ``smoothing`` to both class counts of every word seen in either class. If either class has
    no examples, the classifier has no weights and a zero prior, so every URL gets even odds.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be above 0")
    labelled = examples.select(
        is_blocked.alias("blocked"), _url_word_arrays().alias("words")
    ).dropna(subset="blocked")
    blocked = col("blocked")
    class_counts = [
        count_if(blocked).alias("blocked"),
        count_if(~blocked).alias("allowed"),
    ]
    num_blocked, num_allowed = labelled.agg(*class_counts).first()

    word_counts = (
        _explode_url_parts(labelled, col("words"), "word", "blocked")
        .groupBy("part", "word")
        .agg(*class_counts)
    )
    word_counts, (vocab_size, *totals) = materialize_with_metrics(
        word_counts, count("*"), F.sum("blocked"), F.sum("allowed")
    )
    blocked_likelihood, allowed_likelihood = (
        (col(name) + smoothing) / (total + smoothing * vocab_size)
        for name, total in zip(("blocked", "allowed"), totals)
    )
    weights = word_counts.select(
        "part",
        "word",
        scaled_log(blocked_likelihood / allowed_likelihood).alias("weight"),
    )
    if not (num_blocked and num_allowed):
        return UrlClassifier(weights.limit(0), 0)
    return UrlClassifier(
        weights, round(LOG_SCALE * math.log(num_blocked / num_allowed))
    )


def with_url_verdict(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Rules = (),
    max_score: float = 0.0,
) -> DataFrame:
    """Add the matching ``rule`` (if any), the ``verdict`` and the classifier ``score`` to ``with_url_words`` output.

    ``rules`` is a short list or a DataFrame of any size; see ``with_matched_rule`` for precedence. If no rule matches,
    a URL is blocked when its score, the log odds of blocking, exceeds ``max_score``. Out-of-vocabulary words are
    ignored, and a null URL scores the prior.
    """
    output_cols = ["rule", "verdict", "score"]
    packed = pack_passthrough_columns(
        pages, output_cols, host=col("host"), path=col("path"), words=_url_word_arrays()
    )
    word_weights = skew_aware_join(
        _explode_distinct_url_parts(packed, col("words"), "word"),
        classifier.weights,
        ["part", "word"],
    )
    weight_sums = word_weights.groupBy("spelling").agg(
        F.sum("weight").alias("evidence")
    )
    with_rules = with_matched_rule(packed, rules).withColumn(
        "spelling", _url_parts_key(col("words"))
    )
    scored = skew_aware_join(with_rules, weight_sums, ["spelling"], "left")

    rule = col("ruling")
    score = (zeroifnull("evidence") + classifier.prior) / LOG_SCALE
    verdict = coalesce(rule["verdict"], when(score > max_score, BLOCK).otherwise(ALLOW))
    return scored.select(
        "row.*",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        score.alias("score"),
    )


def _url_word_arrays() -> Column:
    return array("host_words", "path_words")


def _url_parts_key(part_arrays: Column) -> Column:
    """Hash the host and path arrays of letter runs into a compact join key."""
    return text_digest(
        concat_ws("/", array_join(part_arrays[0], " "), array_join(part_arrays[1], " "))
    )


def _explode_url_parts(
    df: DataFrame, part_arrays: Column, output_col: str, passthrough_col: str
) -> DataFrame:
    """Explode the host and path arrays into one row per element, with its ``part`` and its index as ``place``."""
    parts = df.select(
        passthrough_col,
        explode(map_from_arrays(lit(list(_URL_PARTS)), part_arrays)).alias(
            "part", "elements"
        ),
    )
    return parts.select(
        passthrough_col, "part", posexplode("elements").alias("place", output_col)
    )


def _explode_distinct_url_parts(
    df: DataFrame, part_arrays: Column, output_col: str
) -> DataFrame:
    """Apply ``_explode_url_parts`` once per distinct ``spelling`` key. Duplicates are combined before the shuffle."""
    distinct = (
        df.select(part_arrays.alias("lists"))
        .distinct()
        .withColumn("spelling", _url_parts_key(col("lists")))
    )
    return _explode_url_parts(distinct, col("lists"), output_col, "spelling")
