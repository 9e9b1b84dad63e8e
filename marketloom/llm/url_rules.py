"""Longest-match lookup of URL rules, for short rule lists or published blocklists with millions of entries.

A short list is compiled into a single expression. A rule table is joined, but never on host alone because of skew: one
host may have both a third of the pages and a million rules. Each URL is first joined on its domain suffixes to get the
path lengths of their rules, then on its own path prefixes of those lengths. Each lookup matches at most one rule.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    least,
    left,
    lit,
    max_by,
    regexp_count,
    sequence,
    struct,
    when,
)

from marketloom.llm.columns import pack_passthrough_columns, text_digest
from marketloom.operators.joins import Facts, skew_aware_join

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """An allow or block ``verdict`` for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Check whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


Rules = Sequence[Rule] | DataFrame


def with_matched_rule(urls: DataFrame, rules: Rules) -> DataFrame:
    """Add ``ruling``, the ``name`` and ``verdict`` of the best rule for each ``host`` and ``path``, or null if none.

    The longest matching rule takes precedence; ties go to the longer host, then to block over allow. A null host or
    path matches no rule. A rule DataFrame has the fields of ``Rule`` as columns. In it, a null path defaults to ``/``,
    a null host matches nothing, duplicate rows have no effect, and an invalid or null verdict raises an error.
    """
    packed = pack_passthrough_columns(
        urls, ["ruling"], host=col("host"), path=col("path")
    )
    if not isinstance(rules, DataFrame):
        return packed.select("row.*", _match_rule_list(rules).alias("ruling"))
    keyed = packed.withColumn(
        "address", text_digest(concat(F.length("host"), lit(":"), "host", "path"))
    )
    matches = _match_rule_table(keyed.drop("row").distinct(), rules)
    return skew_aware_join(keyed, matches, ["address"], "left").select(
        "row.*", "ruling"
    )


def _match_rule_list(rules: Sequence[Rule]) -> Column:
    def build_match_expr(rule: Rule) -> Column:
        result = struct(
            lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(rule.fits(col("host"), col("path")), result)

    by_precedence = sorted(
        rules,
        key=lambda rule: (-len(str(rule)), -len(rule.host), rule.verdict != BLOCK),
    )
    return coalesce(
        *map(build_match_expr, by_precedence),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def _match_rule_table(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``ruling`` for each distinct ``address`` that matches a rule in the table."""
    rule_table, max_labels = _materialize_rules(rules)
    prefix_lengths = rule_table.rows.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )

    num_labels = explode(sequence(lit(1), least(_label_count("host"), lit(max_labels))))
    domains = urls.withColumn("labels", num_labels).withColumn(
        "domain", expr("substring_index(host, '.', -labels)")
    )
    candidate_length = explode(
        F.filter("lengths", lambda length: length <= F.length("path"))
    )
    probes = skew_aware_join(domains, prefix_lengths, ["domain"]).withColumn(
        "length", candidate_length
    )
    prefixes = probes.select(
        "address", "domain", left("path", "length").alias("prefix")
    )

    name = concat("domain", "prefix")
    verdict = when(col("blocks"), BLOCK).otherwise(ALLOW)
    precedence = struct(F.length(name), F.length("domain"))
    best_match = max_by(
        struct(name.alias("name"), verdict.alias("verdict")), precedence
    )
    return (
        rule_table.join(prefixes, ["domain", "prefix"])
        .groupBy("address")
        .agg(best_match.alias("ruling"))
    )


def _materialize_rules(rules: DataFrame) -> tuple[Facts, int]:
    """Deduplicate, validate and materialize the rules.

    Returns one ``blocks`` flag per (``domain``, ``prefix``), and the maximum number of labels in any domain.
    """
    verdict = col("verdict")
    prefix = coalesce("path", lit("/"))
    merged = rules.groupBy(col("host").alias("domain"), prefix.alias("prefix")).agg(
        bool_or(verdict == BLOCK).alias("blocks"),
        count_if(verdict.isNull() | ~verdict.isin(ALLOW, BLOCK)).alias("unknown"),
    )
    rule_table = Facts.store(merged, F.max(_label_count("domain")), F.sum("unknown"))
    max_labels, num_invalid = rule_table.measures
    if num_invalid:
        raise ValueError(
            f"a rule's verdict is {ALLOW!r} or {BLOCK!r}, but {num_invalid} rows have neither"
        )
    return rule_table.part("domain", "prefix", "blocks"), max(max_labels, 1)


def _label_count(host_col: str) -> Column:
    return regexp_count(host_col, lit("[.]")) + 1
