"""Runtime filters that push one table's keys down to the scan of another, so that it can skip files and row groups.

A join only pushes a not-null filter on its key down to the scan, so the keys are materialized and counted first. A small
key set is pushed down as an IN list. A large one becomes a few range predicates that exclude the widest gaps, so that
one outlier key doesn't force a full scan, and a semi join filters the remaining rows. Range predicates don't work for
tickers, whose case varies, so large ticker sets are pushed down as shared prefixes instead.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    explode,
    floor,
    hour,
    left,
    lit,
    minute,
    rpad,
    unix_date,
    upper,
)
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType

from marketloom.functions.conditions import is_in, starts_with_any
from marketloom.functions.text import iter_prefix_case_variants
from marketloom.operators.joins import Facts
from marketloom.operators.records import (
    MAX_PUSHED_PREFIXES,
    PREFIX_LENGTHS,
    top_n_per_key,
    filter_by_tickers,
)
from marketloom.runtime import MAX_BROADCAST_BYTES, get_limit

MAX_LISTED_KEYS = 10_000
MAX_RANGES = 16

# The key range is split into this many equal-width buckets, and only each bucket's min and max keys are collected.
_CELLS = 4096
# A string key's ordinal comes from this many leading bytes, which a double can represent exactly.
_KEY_PREFIX_BYTES = 6


@dataclass(frozen=True)
class KeySet:
    """The materialized distinct non-null values of ``column``, also collected in ``listed`` unless there are too many."""

    column: str
    stored: Facts
    listed: list | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "KeySet":
        """Build a key set from a string, integer, date or timestamp_ntz column of ``df``."""
        return cls.of_facts(
            Facts.store(df.select(column).distinct(), count("*")), column
        )

    @classmethod
    def of_facts(cls, facts: Facts, column: str) -> "KeySet":
        """Build a key set from ``facts``, which must have one row per key and its row count as the first measure."""
        non_null_keys = facts.part(column, where=col(column).isNotNull())
        can_collect = facts.measures[0] <= MAX_LISTED_KEYS and facts.size <= get_limit(
            facts.rows, MAX_BROADCAST_BYTES
        )
        return cls(
            column,
            non_null_keys,
            [row[0] for row in non_null_keys.rows.collect()] if can_collect else None,
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Drop rows that cannot match any key, using only a pushdown filter. False positives may remain."""
        if self.listed is not None:
            return df.filter(is_in(self.column, self.listed))
        data_type = self.stored.rows.schema[0].dataType
        range_predicates = (
            col(self.column).between(*(lit(bound).cast(data_type) for bound in bounds))
            for bounds in self.ranges
        )
        return df.filter(reduce(or_, range_predicates, lit(False)))

    @cached_property
    def ranges(self) -> list[tuple[str, str]]:
        """The inclusive bounds, as strings, of up to ``MAX_RANGES`` ascending ranges that cover all the keys."""
        key = col(self.column)
        ordinals_df = self.stored.rows.select(
            key.alias("key"),
            _key_ordinal(key, self.stored.rows.schema[0].dataType).alias("at"),
        )
        min_ordinal, max_ordinal = ordinals_df.agg(F.min("at"), F.max("at")).first()
        if min_ordinal is None:
            return []
        bucket_id = floor(
            (col("at") - min_ordinal)
            / ((max_ordinal - min_ordinal) or 1.0)
            * (_CELLS - 1)
        ).alias("number")
        bounds = F.min("key").cast("string").alias("first"), F.max("key").cast(
            "string"
        ).alias("last")
        buckets = sorted(ordinals_df.groupBy(bucket_id).agg(*bounds).collect())

        gaps = {
            index: bucket.number - previous.number - 1
            for index, (previous, bucket) in enumerate(pairwise(buckets), 1)
        }
        split_points = sorted(
            nlargest(MAX_RANGES - 1, filter(gaps.get, gaps), key=gaps.get)
        )
        return [
            (buckets[start].first, buckets[end - 1].last)
            for start, end in pairwise([0, *split_points, len(buckets)])
        ]

    def select(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match one of the keys."""
        pruned_df = self.narrow(df)
        return (
            pruned_df
            if self.listed is not None
            else self.stored.join(pruned_df, [self.column], "left_semi")
        )

    def select_tickers(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose ``ticker`` matches a key case-insensitively. The keys must be upper case."""
        if self.listed is not None:
            return filter_by_tickers(df, self.listed)
        if self.prefixes is not None:
            df = df.filter(starts_with_any("ticker", self.prefixes))
        symbols = Facts(self.stored.rows.toDF("_symbol"), self.stored.size)
        return symbols.join(
            df.withColumn("_symbol", upper("ticker")), ["_symbol"], "left_semi"
        ).drop("_symbol")

    @cached_property
    def prefixes(self) -> list[str] | None:
        """All case variants of the upper-case keys' longest prefixes that fit the pushdown limit.

        None if even single-character prefixes exceed the limit.
        """
        lengths_df = self.stored.rows.toDF("key").withColumn(
            "length", explode(lit(list(PREFIX_LENGTHS)))
        )
        prefixes_df = lengths_df.select(
            "length", left("key", "length").alias("start")
        ).distinct()
        # Collect one more than the limit to detect when it is exceeded.
        prefix_rows = top_n_per_key(
            prefixes_df, ["length"], ["start"], MAX_PUSHED_PREFIXES + 1, "place"
        ).collect()
        for length in PREFIX_LENGTHS:
            variants = {
                variant
                for row in prefix_rows
                if row.length == length
                for variant in iter_prefix_case_variants(row.start)
            }
            if len(variants) <= MAX_PUSHED_PREFIXES:
                return sorted(variants)
        return None


def _key_ordinal(key: Column, data_type: DataType) -> Column:
    """Map a key to a monotonically non-decreasing double, used to measure the gaps between keys."""
    if isinstance(data_type, StringType):
        key = conv(
            F.hex(rpad(key.cast("binary"), _KEY_PREFIX_BYTES, lit(b"\0"))), 16, 10
        )
    elif isinstance(data_type, DateType):
        key = unix_date(key)
    elif isinstance(data_type, TimestampNTZType):
        key = (
            unix_date(key.cast("date")).cast("bigint") * 24 + hour(key)
        ) * 60 + minute(key)
    return key.cast("double")
