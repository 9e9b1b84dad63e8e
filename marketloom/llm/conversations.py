"""Repair conversations so that each has an optional system turn followed by user/assistant turn pairs.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Roles are identified by their first
letter. Each turn is assigned the first fault that applies: *blank* if it has no words, *duplicate* if an earlier turn
has the same role and text, or *truncated* if it doesn't end in ``.``, ``!`` or ``?``.

Turns are ordered by turn number, nulls first, with ties broken by role, text prefix and then content digest. A null
role or text is treated as empty. Repeated rows are duplicates. Rows with a null ``conv_id`` form one conversation.

Texts are never collected per conversation. Each conversation is partitioned into *sections* of consecutive turn
numbers, so long conversations are spread across tasks. Only the signature and the audit string, one letter per turn,
are held in full. Skewed sections, where many rows have the same or a null turn number, are sorted across tasks and
split into pieces, each of which becomes its own section.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    get,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    reverse,
    row_number,
    sort_array,
    struct,
    transform,
    try_subtract,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.llm.columns import (
    WORD_PATTERN,
    pack_passthrough_columns,
    text_digest,
    iter_column_chunks,
    sanitize_text,
    sanitized_text_column,
    with_row_udf_columns,
)
from marketloom.llm.role_automaton import (
    DELETE,
    INSERT,
    KEEP,
    REROLE,
    INVALID_ROLE,
    EditCosts,
    SuffixAutomaton,
)
from marketloom.operators.joins import Facts
from marketloom.operators.ordering import with_row_number
from marketloom.runtime import materialize_and_clean_shuffles

FAULT_TYPES = ("blank", "duplicate", "truncated")
SECTION_TURNS = 1024

_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
_VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
# Matches the edits for one input turn: preceding insertions, its own edit, and any insertions ending the conversation.
_TURN_EDITS_PATTERN = f"{INSERT}*[^{INSERT}](?:{INSERT}+$)?"
_CONTENT_PREFIX_LENGTH = 32
_TURN_SORT_COLUMNS = ("turn", "role", "opening", "content")
# Sections with more rows than this are treated as skewed and split into pieces.
_MAX_SECTION_ROWS = 4 * SECTION_TURNS
_DIGEST_BATCH_SIZE = 10_000


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Return the repaired turns by running ``plan_repairs`` followed by ``apply_repairs``."""
    return apply_repairs(turns_df, plan_repairs(turns_df, costs))


def plan_repairs(turns_df: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return one materialized row per ``conv_id`` with its fault counts and repair plan. Empty input yields no rows.

    ``gaps`` counts missing turn numbers between the minimum and maximum; ``blank``, ``duplicate`` and ``truncated``
    count faulty turns; and ``illegal`` counts invalid role transitions. ``audit`` is the minimum-cost edit sequence,
    with ties on ``cost`` broken by ASCII order. Each edit is written as its initial: Keep, Rerole to user or assistant,
    Insert an empty user or assistant turn, or Delete (mandatory for blank and duplicate turns).
    ``sections`` is used by ``apply_repairs``.
    """
    signatures_df = _build_signatures(
        _flag_faults(_with_section_position(turns_df, []).drop("row", "text"))
    )
    # Range-partition by reversed signature to colocate shared suffixes. The id hash salts very common signatures.
    partitioned_df = signatures_df.repartitionByRange(
        left("backwards", lit(SECTION_TURNS)), F.hash("conv_id")
    )
    schema = StructType(
        [
            *signatures_df.drop("backwards").schema,
            *StructType.fromDDL("cost bigint, audit string"),
        ]
    )
    plans_df = partitioned_df.sortWithinPartitions("backwards").mapInArrow(
        partial(_solve_repair_batches, costs), schema
    )
    return materialize_and_clean_shuffles(
        plans_df.select(
            "conv_id", "gaps", *FAULT_TYPES, "illegal", "cost", "audit", "sections"
        )
    )


def apply_repairs(turns_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Apply the repair plans computed for these turns. ``plans_df`` may be filtered first, e.g. to low-cost plans.

    ``turn`` is renumbered from 0, ``source_turn`` holds the original number, and ``edit`` is ``K``, ``R`` or ``I``.
    Inserted turns have empty text and null passthrough columns.
    """
    output_names = ["conv_id", "turn", "role", "text", "edit", "source_turn"]
    joined_df = _with_section_position(turns_df, output_names).join(
        _get_section_edits(plans_df), "section"
    )
    output_edits = regexp_extract_all(
        col("steps")[col("place") - 1], lit(f"[^{DELETE}]"), 0
    )
    joined_df = joined_df.withColumn("made", output_edits).drop("steps")
    running_count = F.sum(F.size("made")).over(
        Window.partitionBy("section").orderBy("place")
    )
    numbered_df = joined_df.withColumn(
        "first_turn", col("first_turn") + running_count - F.size("made")
    )
    exploded_df = numbered_df.select("*", posexplode("made").alias("offset", "edit"))

    turn = col("first_turn") + col("offset")
    is_original = col("edit") != INSERT
    # Assistant and user turns alternate. Count from the end so that a leading system turn doesn't affect the parity.
    expected_role = when((col("turn_count") - turn) % 2 == 1, "assistant").otherwise(
        "user"
    )
    return exploded_df.withColumn("row", when(is_original, col("row"))).select(
        col("section.conv_id").alias("conv_id"),
        turn.alias("turn"),
        when(col("edit") == KEEP, col("role")).otherwise(expected_role).alias("role"),
        when(is_original, col("text")).otherwise("").alias("text"),
        "edit",
        when(is_original, col("turn")).alias("source_turn"),
        "row.*",
    )


def compute_transcript_digests(repaired_df: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each repaired conversation's newline-joined ``role:text`` lines, by ``conv_id``.

    Hashing is sequential, so each conversation is streamed through a single task but never held in memory in full.
    """
    line = concat(
        when(col("turn") > 0, "\n").otherwise(""), "role", lit(":"), "text"
    ).cast("binary")
    sorted_df = (
        repaired_df.select("conv_id", "turn", line)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn")
    )
    schema = repaired_df.select(
        "conv_id", lit(None).cast("string").alias("sha256")
    ).schema
    return sorted_df.drop("turn").mapInArrow(
        partial(_hash_transcript_batches, to_arrow_schema(schema)), schema
    )


def _with_section_position(turns_df: DataFrame, output_names: list[str]) -> DataFrame:
    """Add each turn's ``section`` key and its 1-based position within that section (``place``)."""
    turn = col("turn").cast("bigint")
    role = sanitize_text(col("role"))
    text = sanitized_text_column()
    section = _section_key(turn - pmod(turn, lit(SECTION_TURNS)), lit(None))
    digest = text_digest(concat(length(role), lit(":"), role, text))
    prefix = left(text, lit(_CONTENT_PREFIX_LENGTH))
    text_fault = when(~text.rlike(WORD_PATTERN), "blank").when(
        ~text.rlike(_SENTENCE_END_PATTERN), "truncated"
    )
    working_cols = {
        "section": section,
        "turn": turn,
        "role": role,
        "text": text,
        "opening": prefix,
        "content": digest,
    }
    packed_df = pack_passthrough_columns(
        turns_df, output_names, **working_cols, flaw=text_fault
    )
    position = row_number().over(
        Window.partitionBy("section").orderBy(*_TURN_SORT_COLUMNS)
    )

    skewed_sections = Facts.store(
        packed_df.groupBy("section").count().where(col("count") > _MAX_SECTION_ROWS)
    )
    if not skewed_sections.size:
        return packed_df.withColumn("place", position)
    regular_df, skewed_df = (
        skewed_sections.join(packed_df, ["section"], how)
        for how in ("left_anti", "left_semi")
    )
    return regular_df.withColumn("place", position).unionByName(
        _split_sections(skewed_df)
    )


def _section_key(start: Column, piece: Column) -> Column:
    """Build a section key. Using a struct makes joins null-safe; ``piece`` is null unless the section was split."""
    return struct(
        col("conv_id").alias("conv_id"),
        start.alias("start"),
        piece.cast("bigint").alias("piece"),
    )


def _split_sections(rows: DataFrame) -> DataFrame:
    """Split sections of any size into pieces of ``SECTION_TURNS`` rows, preserving turn order."""
    # A unique tiebreaker spreads identical rows across tasks too. The ids are materialized before the sort uses them.
    salted_df = rows.withColumn("copy", monotonically_increasing_id())
    numbered_df = with_row_number(
        salted_df, [*_TURN_SORT_COLUMNS, "copy"], ["section"], "place"
    ).drop("copy")
    piece = expr(f"(place - 1) DIV {SECTION_TURNS}")
    position = expr(f"int((place - 1) % {SECTION_TURNS} + 1)")
    return numbered_df.withColumns(
        {"section": col("section").withField("piece", piece), "place": position}
    )


def _flag_faults(turns_df: DataFrame) -> DataFrame:
    """Flag faults. To avoid skew, duplicates are found within each section, then among sections' first occurrences."""
    is_local_dup = (
        row_number().over(Window.partitionBy("section", "content").orderBy("place")) > 1
    )
    flagged_df = turns_df.withColumn("repeats_in", when(is_local_dup, col("section")))
    is_global_dup = (
        row_number().over(
            Window.partitionBy("section.conv_id", "content", "repeats_in").orderBy(
                "section"
            )
        )
        > 1
    )
    is_duplicate = ~col("flaw").eqNullSafe("blank") & (
        col("repeats_in").isNotNull() | is_global_dup
    )
    role_initial = left("role", lit(1))
    return flagged_df.select(
        *("section", "place", "turn"),
        when(role_initial.isin(*"sua"), role_initial).otherwise("o").alias("initial"),
        when(is_duplicate, "duplicate").otherwise(col("flaw")).alias("fault"),
    )


def _build_signatures(turns_df: DataFrame) -> DataFrame:
    """Aggregate each conversation's fault counts, section sizes (``sections``) and reversed signature (``backwards``)."""
    fault, initial = col("fault"), col("initial")
    symbol = (
        when(fault.isNull(), initial)
        .when(fault == "truncated", upper(initial))
        .otherwise(INVALID_ROLE)
    )

    def collect_sorted(*fields: Column | str) -> Column:
        return sort_array(collect_list(struct(*fields))).alias("parts")

    def concat_field(field: str) -> Column:
        return array_join(col("parts")[field], "").alias(field)

    sections_df = turns_df.groupBy("section").agg(
        collect_sorted("place", "initial", symbol.alias("symbol")),
        F.min("turn").alias("least"),
        F.max("turn").alias("greatest"),
        F.size(collect_set("turn")).alias("numbers"),
        *(count_if(fault == name).alias(name) for name in FAULT_TYPES),
    )
    section_fields = (
        "section.start",
        "section.piece",
        F.size("parts").alias("size"),
        "least",
        "greatest",
    )
    conversations_df = sections_df.groupBy(col("section.conv_id").alias("conv_id")).agg(
        collect_sorted(
            *section_fields, concat_field("initial"), concat_field("symbol")
        ),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        *(F.sum(name).alias(name) for name in ("numbers", *FAULT_TYPES)),
    )
    # A turn number that spans two adjacent pieces is counted in both, so subtract the overlaps.
    overlaps = F.filter(
        "parts",
        lambda part, index: part["least"] == get("parts", index - 1)["greatest"],
    )
    n_distinct = col("numbers") - F.size(overlaps)
    initials = concat_field("initial")
    return conversations_df.select(
        "conv_id",
        when(n_distinct > 0, try_subtract("greatest", col("least") + (n_distinct - 1)))
        .otherwise(0)
        .alias("gaps"),
        *FAULT_TYPES,
        (length(initials) - 1 - regexp_count(initials, lit(_VALID_TRANSITION_PATTERN)))
        .cast("bigint")
        .alias("illegal"),
        transform(
            "parts",
            lambda part: part.dropFields("least", "greatest", "initial", "symbol"),
        ).alias("sections"),
        reverse(concat_field("symbol")).alias("backwards"),
    )


def _solve_repair_batches(
    costs: EditCosts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automaton = SuffixAutomaton(costs)
    for batch in batches:
        repairs = list(map(automaton.repair, batch["backwards"].to_pylist()))
        batch_with_cost = batch.append_column(
            "cost", pa.array([cost for cost, _ in repairs], pa.int64())
        )
        yield batch_with_cost.append_column(
            "audit", pa.array([audit for _, audit in repairs])
        ).drop_columns("backwards")


def _get_section_edits(plans_df: DataFrame) -> DataFrame:
    """Return one row per ``section`` with its per-turn edits, ``first_turn`` and the conversation's ``turn_count``."""
    schema_ddl = (
        "cuts array<struct<edits: string, first_turn: bigint>>, turn_count bigint"
    )
    split_df = with_row_udf_columns(
        plans_df,
        schema_ddl,
        _split_audit_by_section,
        col("audit"),
        col("sections.size"),
    )
    return split_df.select(
        "conv_id", "turn_count", inline(arrays_zip("sections", "cuts"))
    ).select(
        _section_key(col("sections.start"), col("sections.piece")).alias("section"),
        regexp_extract_all("cuts.edits", lit(_TURN_EDITS_PATTERN), 0).alias("steps"),
        "cuts.first_turn",
        "turn_count",
    )


def _split_audit_by_section(
    audit: str, sizes: list[int]
) -> tuple[list[tuple[str, int]], int]:
    matches = re.finditer(_TURN_EDITS_PATTERN, audit)
    section_edits = []
    turn_count = 0
    for size in sizes:
        edits = "".join(match[0] for match in islice(matches, size))
        section_edits.append((edits, turn_count))
        turn_count += sum(map(edits.count, (INSERT, KEEP, REROLE)))
    return section_edits, turn_count


def _hash_transcript_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        lines = (
            line
            for batch in batches
            for chunk in iter_column_chunks(*batch.columns)
            for line in zip(*chunk)
        )
        for conv_id, conv_lines in groupby(lines, itemgetter(0)):
            hasher = hashlib.sha256()
            for _, line in conv_lines:
                hasher.update(line)
            yield conv_id, hasher.hexdigest()

    digests = iter_digests()
    while chunk := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)
