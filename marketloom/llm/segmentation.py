"""Splitting run-together names such as ``cheappills`` into words, by Viterbi search under a unigram model.

The model is a table of every word of the corpus, and is never collected. Each distinct name is joined to it by its
substrings, which gives the name's lattice of known words, and the search needs only that lattice. A long name is looked
up in overlapping *stretches*, which are spread over tasks, and is then searched whole, in time linear in its lattice.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    explode,
    least,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
)

from marketloom.functions.arrays import constant_array
from marketloom.llm.columns import (
    text_digest,
    sanitized_text_column,
    with_row_udf_columns,
)
from marketloom.operators.joins import skew_aware_join
from marketloom.runtime import materialize, materialize_with_metrics

# The most letters that a known word can have: those of one label of a host name.
MAX_WORD_LETTERS = 63
# Logarithms are kept as whole millionths, so that sums and ties don't depend on the order of their terms.
LOG_SCALE = 1_000_000

# Each letter makes a word that the model lacks ten times less likely.
_LETTER_COST = round(LOG_SCALE * math.log(10))
_WORD_PATTERN = rf"\p{{L}}{{1,{MAX_WORD_LETTERS}}}"
# A stretch starts every ``MAX_WORD_LETTERS`` letters, and holds every word that starts before the next one does.
_CHUNK_PATTERN = rf"(?=(.{{1,{2 * MAX_WORD_LETTERS - 1}}})).{{1,{MAX_WORD_LETTERS}}}"


@dataclass(frozen=True)
class WordModel:
    """A table of each ``word`` and its ``cost``, minus the log of its share; and the cost of a word seen once."""

    words: DataFrame
    rarest_cost: int


def extract_letter_runs(text: Column) -> Column:
    """The lower-cased runs of letters, however long."""
    return regexp_extract_all(lower(text), lit(r"\p{L}++"), 0)


def scaled_log(ratio: Column) -> Column:
    """The logarithm of a positive number, in ``LOG_UNITS``."""
    return F.round(log(ratio) * LOG_SCALE).cast("bigint")


def fit_word_model(
    docs: DataFrame, extra_words: Sequence[str] = (), extra_share: float = 1e-4
) -> WordModel:
    """Count the words of every whole ``text``. Null and empty texts have none, and repeated rows count each time.

    Each of ``extra_words`` is counted ``extra_share`` of the total more, and once at least, so that it is recognised
    even where the corpus never uses it. A run of over ``MAX_WORD_LETTERS`` letters counts as several words.
    """
    words = regexp_extract_all(lower(sanitized_text_column()), lit(_WORD_PATTERN), 0)
    counts = docs.select(explode(words).alias("word")).groupBy("word").count()
    counts, (total,) = materialize_with_metrics(counts, F.sum("count"))
    extra = sorted({word.lower() for word in extra_words})
    bonus = max(round(extra_share * total), 1)
    total = max(total + bonus * len(extra), 1)

    listed = constant_array(extra, "string")
    is_extra = array_contains(listed, col("word"))
    bonuses = docs.sparkSession.range(1, numPartitions=1).select(
        explode(listed), lit(bonus)
    )
    raised = counts.filter(is_extra).union(bonuses).groupBy("word").agg(F.sum("count"))
    cost = scaled_log(total / col("count")).alias("cost")
    return WordModel(
        counts.filter(~is_extra).union(raised).select("word", cost),
        round(LOG_SCALE * math.log(total)),
    )


def segment_names(names: DataFrame, model: WordModel) -> DataFrame:
    """For a frame of distinct values of ``name``, as ``names_in`` gives them, the likeliest ``words`` of each."""
    name = col("name")
    # Behind a generator the key is worked out once for a name, and not again for each of its stretches.
    keyed = names.select(name, explode(array(text_digest(name))).alias("key"))
    cut = posexplode(regexp_extract_all(name, lit(_CHUNK_PATTERN), 1)).alias(
        "number", "stretch"
    )
    stretches = materialize(keyed.select("key", cut))
    looked_up = skew_aware_join(
        stretches,
        _build_lattices(stretches.select("stretch").distinct(), model),
        ["stretch"],
    )

    parts = sort_array(collect_list(struct("number", "stretch", "edges"))).alias(
        "parts"
    )
    search = partial(_segment_row, model.rarest_cost)
    found = with_row_udf_columns(
        looked_up.groupBy("key").agg(parts),
        "name string, words array<string>",
        search,
        col("parts"),
    )
    return found.select("name", "words")


def viterbi(
    name: str, costs: dict[tuple[int, int], int], rarest_cost: int
) -> list[str]:
    """The cheapest way to cut ``name`` into words, given the ``costs`` of the known ones by their start and end.

    Any other word costs ``rarest_cost``, which no known one exceeds, and more for each letter. Of ways that cost the
    same, that with the fewest words wins, and then that with the longest last word.
    """
    known = defaultdict(list)
    for (start, end), cost in costs.items():
        known[end].append((start, cost))
    # A way is its cost, its number of words and the start of the last. Each letter adds the same to all ways that end
    # in an unknown word, so only the best of them is followed.
    best, unknown = [(0, 0, 0)], (rarest_cost, 1, 0)
    for end in range(1, len(name) + 1):
        unknown = (unknown[0] + _LETTER_COST, *unknown[1:])
        ways = (
            (best[start][0] + cost, best[start][1] + 1, start)
            for start, cost in known.pop(end, ())
        )
        best.append(min([unknown, *ways]))
        unknown = min(unknown, (best[end][0] + rarest_cost, best[end][1] + 1, end))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][2] : end])
        end = best[end][2]
    return words[::-1]


def _build_lattices(stretches: DataFrame, model: WordModel) -> DataFrame:
    """The ``edges`` of each ``stretch``: the known words that start before the next stretch does."""
    stretch = col("stretch")
    start = col("start")
    end = col("end")
    spans = (
        stretches.withColumn(
            "start", explode(sequence(lit(0), _max_word_end(stretch, lit(0)) - 1))
        )
        .withColumn("end", explode(sequence(start + 1, _max_word_end(stretch, start))))
        .withColumn("word", stretch.substr(start + 1, end - start))
    )
    # Only the words that some name holds go on to the join in which a substring such as "e" is a hot key.
    held = model.words.join(spans.select("word").distinct(), "word", "left_semi")
    edge = when(col("cost").isNotNull(), struct(start, end, "cost"))
    return (
        skew_aware_join(spans, held, ["word"], "left")
        .groupBy("stretch")
        .agg(collect_list(edge).alias("edges"))
    )


def _max_word_end(stretch: Column, start: Column) -> Column:
    """The furthest that a known word from ``start`` can end."""
    return least(length(stretch), start + MAX_WORD_LETTERS)


def _segment_row(rarest_cost: int, parts: list[dict]) -> tuple[str, list[str]]:
    name = "".join(part["stretch"][:MAX_WORD_LETTERS] for part in parts)
    costs = {}
    for part in parts:
        offset = part["number"] * MAX_WORD_LETTERS
        costs.update(
            {
                (offset + edge["start"], offset + edge["end"]): edge["cost"]
                for edge in part["edges"]
            }
        )
    return name, viterbi(name, costs, rarest_cost)
