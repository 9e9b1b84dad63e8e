"""Test that conversation repair matches the minimum-cost repair found by brute-force search."""

import random
from collections import defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_contains, lit, size

from marketloom.llm import conversations
from marketloom.llm.conversations import (
    SECTION_TURNS,
    apply_repairs,
    plan_repairs,
    repair_conversations,
    compute_transcript_digests,
)
from marketloom.llm.role_automaton import EditCosts, SuffixAutomaton
from tests.llm import plain
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    get_physical_plan,
    generate_text,
    with_colliding_columns,
)
from tests.support.runs import as_if_large, with_limits

_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
_INTERNAL_COLUMN_NAMES = [
    "section",
    "place",
    "content",
    "steps",
    "made",
    "first_turn",
    "piece",
    "copy",
]
signature_strategy = st.text("suaoSUAOx", max_size=9)


def brute_force_repair(signature, costs=(2, 3, 2, 1)):
    faults = [
        "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
        for symbol in signature
    ]
    return plain.find_min_cost_repair(signature.lower(), faults, costs)[:2]


@pytest.fixture(scope="module")
def odd_turns(spark):
    # All of these turns are synthetic test data.
    rng, rows = random.Random(0), []
    roles = ["user", "assistant"] * 5 + ["system", "usher", "User", "tool", "", None]
    texts = [
        "Hi.",
        "Hi.",
        "Why?\t\n",
        "No!",
        "cut o",
        "ends in a space. ",
        "a.\nb",
        "",
        " \t\r",
        None,
        "😀.",
    ]
    for conv_id in [*range(150), -(2**62), None]:
        stride = rng.choice([1, 1, 400, SECTION_TURNS])
        for _ in range(rng.randint(1, 9)):
            turn = rng.choice([None, *range(-2 * stride, 9 * stride, stride)])
            rows.append(
                (
                    conv_id,
                    turn,
                    rng.choice(roles),
                    rng.choice([*texts, f"Line {len(rows)}."]),
                )
            )
    rows += [
        (200, None, "user", "Only this."),
        (201, 3, None, None),
        *[(202, 0, "user", "Again.")] * 3,
    ]
    rows += [
        (203, 0, "user", generate_text("long", 50_000) + "?"),
        (203, 1, "assistant", "Short."),
    ]
    rng.shuffle(rows)
    turns_by_id = defaultdict(list)
    for conv_id, *turn in rows:
        turns_by_id[conv_id].append(turn)
    turns_df = with_colliding_columns(spark.createDataFrame(rows, _SCHEMA)).withColumns(
        dict.fromkeys(_INTERNAL_COLUMN_NAMES, lit("mine"))
    )
    return turns_df, {
        conv_id: plain.build_conversation_report(turns)
        for conv_id, turns in turns_by_id.items()
    }


@pytest.fixture(scope="module")
def plans(odd_turns):
    return plan_repairs(odd_turns[0])


def test_faults_costs_and_audits_match_reference_on_edge_cases(odd_turns, plans):
    actual = {
        conv_id: tuple(report) for conv_id, *report in plans.drop("sections").collect()
    }
    assert actual == {conv_id: report for conv_id, (report, _) in odd_turns[1].items()}


def test_repaired_turns_match_audit_and_preserve_other_columns(odd_turns, plans):
    turns_df, expected = odd_turns
    repaired_df = apply_repairs(turns_df, plans)
    actual = defaultdict(list)
    for row in map(lambda row: row.asDict(), repaired_df.orderBy("turn").collect()):
        assert row["turn"] == len(actual[row["conv_id"]])
        assert {
            row[name] for name in COLLIDING_COLUMN_NAMES + _INTERNAL_COLUMN_NAMES
        } == {None if row["edit"] == "I" else "mine"}
        actual[row["conv_id"]].append((row["role"], row["text"]))
    assert actual == {
        conv_id: messages for conv_id, (_, messages) in expected.items() if messages
    }
    digests = dict(compute_transcript_digests(repaired_df).collect())
    assert digests == {
        conv_id: plain.hash_transcript(messages) for conv_id, messages in actual.items()
    }


def test_turns_and_edits_are_each_shuffled_once(spark, odd_turns, plans):
    with with_limits(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            get_physical_plan(apply_repairs(odd_turns[0], plans)).count("Exchange") == 2
        )


def test_repairs_conversation_spanning_multiple_sections(spark):
    # Synthetic dialogue: each section's first question duplicates the opening one, and the last answer is missing.
    num_turns = 5 * SECTION_TURNS - 1
    turns_df = spark.range(num_turns).selectExpr(
        "7L AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        f"concat(if(id % {SECTION_TURNS} = 0, 0, id), '.') AS text",
    )
    plans_df = plan_repairs(turns_df)
    assert plans_df.select("duplicate", "cost", size("sections")).collect() == [
        (4, 4 * 5 + 2, 5)
    ]
    repaired_rows = apply_repairs(turns_df, plans_df).orderBy("turn").collect()
    assert [row.role for row in repaired_rows] == ["user", "assistant"] * (
        (num_turns + 1) // 2
    )
    assert [row.turn for row in repaired_rows if row.edit == "I"] == [
        *range(SECTION_TURNS, num_turns, SECTION_TURNS),
        num_turns,
    ]
    assert all(row.source_turn == row.turn for row in repaired_rows if row.edit != "I")


def test_splitting_sections_does_not_change_repairs(spark, odd_turns, monkeypatch):
    monkeypatch.setattr(conversations, "SECTION_TURNS", 2)
    monkeypatch.setattr(conversations, "_MAX_SECTION_ROWS", 1)
    turns_df, expected = odd_turns
    with as_if_large(spark):
        split_plans_df = plan_repairs(turns_df)
        digests = dict(
            compute_transcript_digests(
                apply_repairs(turns_df, split_plans_df)
            ).collect()
        )
    assert split_plans_df.filter(array_contains("sections.piece", 1)).count() > 10
    actual = {
        conv_id: tuple(report)
        for conv_id, *report in split_plans_df.drop("sections").collect()
    }
    assert actual == {conv_id: report for conv_id, (report, _) in expected.items()}
    assert digests == {
        conv_id: plain.hash_transcript(messages)
        for conv_id, (_, messages) in expected.items()
        if messages
    }


@pytest.mark.parametrize(("number", "gaps"), [(None, 0), (5, 3)])
def test_section_size_is_bounded_for_skewed_or_null_turn_numbers(spark, number, gaps):
    # A synthetic question logged 10,000 times, followed by its answer.
    rows = [(1, number, "user", "Hello?")] * 10_000 + [(1, 9, "assistant", "Yes.")]
    turns_df = spark.createDataFrame(rows, _SCHEMA)
    plans_df = plan_repairs(turns_df)
    (plan,) = plans_df.collect()
    assert max(section["size"] for section in plan.sections) == SECTION_TURNS
    assert (plan.gaps, plan.duplicate, plan.audit) == (
        gaps,
        9999,
        "K" + "D" * 9999 + "K",
    )
    repaired_df = apply_repairs(turns_df, plans_df).select(
        "turn", "text", "source_turn"
    )
    assert sorted(repaired_df.collect()) == [(0, "Hello?", number), (1, "Yes.", 9)]


def test_empty_input_returns_no_rows(spark):
    repaired_df = repair_conversations(spark.createDataFrame([], _SCHEMA))
    assert (
        repaired_df.collect() == compute_transcript_digests(repaired_df).collect() == []
    )


def test_automaton_solves_all_short_signatures_with_one_node_per_suffix():
    signatures = [
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoUAx", repeat=length)
    ]
    automaton = SuffixAutomaton()
    for reversed_signature in sorted(signature[::-1] for signature in signatures * 2):
        assert automaton.repair(reversed_signature) == brute_force_repair(
            reversed_signature[::-1]
        )
    assert automaton.solved_nodes == len(signatures)


@settings(deadline=None, max_examples=200)
@given(st.lists(signature_strategy, max_size=5), st.tuples(*[st.integers(1, 5)] * 4))
def test_repair_is_optimal_for_any_costs_and_signature_order(signatures, costs):
    automaton = SuffixAutomaton(EditCosts(*costs))
    assert [automaton.repair(signature[::-1]) for signature in signatures] == [
        brute_force_repair(signature, costs) for signature in signatures
    ]


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)
