"""Compare conversation repair with an exhaustive edit script search. All turns are synthetic."""

import heapq
import random
import re
from hashlib import sha256
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from shelftrack.llm import edit_search
from shelftrack.llm.conversation_repair import repair_conversations, build_repair_report
from shelftrack.llm.edit_search import EditCosts
from shelftrack.sources.frames import literal_table
from tests.llm.support import get_physical_plan, with_conflicting_columns
from tests.support import assert_rows_equal, records, collect_sorted_tuples

CONVERSATION_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def find_min_cost_repair(rows, costs=EditCosts(), exhaustive=False):
    """Return the cost, audit string and turns of the cheapest repair of (role, text, fault) rows.

    Uses uniform-cost search. Unless ``exhaustive`` is set, each state (rows consumed, last role)
    is expanded only once.
    """
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, turns = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        if not exhaustive:
            visited.add((position, initials[-1:]))
        edits = [
            (costs.insert, "I", 0, [(new_role, "")])
            for new_role in ("user", "assistant")
        ]
        for role, text, fault in rows[position : position + 1]:
            edits.append((costs.delete, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                edits.append((penalty, "K", 1, [(role, text)]))
                for new_role in ("user", "assistant"):
                    edits.append((costs.rerole + penalty, "R", 1, [(new_role, text)]))
        for edit_cost, op, consumed, added in edits:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + op, position + consumed, (*turns, *added)),
            )


def build_reference_report(rows, costs=EditCosts()):
    """Build the expected repair report for one conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    classified, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        faults = {"blank": not last_char, "duplicate": (role, text) in seen}
        faults["truncated"] = last_char not in ".!?"
        classified.append(
            (role, text, next((name for name, flag in faults.items() if flag), None))
        )
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, turns = find_min_cost_repair(classified, costs)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *[
            sum(row[2] == name for row in classified)
            for name in ("blank", "duplicate", "truncated")
        ],
        sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(rows)
        ),
        cost,
        audit,
        sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )


def generate_conversations(seed, lengths):
    rng = random.Random(seed)
    roles = ["system", "user", "assistant", "tool", "admin", "User", "", None]
    texts = [
        None,
        "",
        " \t\r\n",
        "\x1c",
        "Same.",
        "Same.",
        "cut of",
        "Ünï 🙂?\n ",
        "x" * 9000 + "!",
    ]
    for conv_id, length in zip([None, *range(len(lengths))], lengths):
        for position in range(length):
            yield (
                conv_id,
                rng.choice([position * 2] * 12 + [None, 0, position * 2 + 2]),
                rng.choice([("user", "assistant")[position % 2]] * 10 + roles),
                rng.choice([f"Turn {position}."] * 12 + [f"Turn {position}", *texts]),
            )


def build_expected_reports(rows, costs=EditCosts()):
    conv_ids = {row[0] for row in rows}
    return [
        (
            conv_id,
            *build_reference_report(
                [row[1:] for row in rows if row[0] == conv_id], costs
            ),
        )
        for conv_id in conv_ids
    ]


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(2, 2, 1, 0)])
def test_edit_search_matches_exhaustive_search_on_short_conversations(costs):
    turn_types = list(product("sua?", [None, "truncated", "blank"]))
    for conversation in (
        combo for length in range(4) for combo in product(turn_types, repeat=length)
    ):
        steps = [
            edit_search.build_turn_step(*turn_type, costs) for turn_type in conversation
        ]
        bounds = edit_search.compute_suffix_bounds(steps)
        actual = edit_search.find_min_cost_path(
            steps, edit_search.EMPTY, edit_search.closings(costs), bounds
        )
        rows = [(role, "", fault) for role, fault in conversation]
        assert actual == find_min_cost_repair(rows, costs, exhaustive=True)[:2]
        assert bounds[0] <= actual[0]


@pytest.mark.parametrize(
    ("costs", "whole_turns", "piece_turns"),
    [(EditCosts(), 512, 32), (EditCosts(), 6, 4), (EditCosts(2, 2, 1, 0), 0, 7)],
)
def test_reports_do_not_depend_on_chunking(spark, costs, whole_turns, piece_turns):
    rows = list(generate_conversations(1, [*range(1, 14)] * 12 + [64, 65, 300]))
    rows += [rows[3], *[rows[-50]] * 40]
    input_df = with_conflicting_columns(
        literal_table(spark, rows, CONVERSATION_SCHEMA),
        "piece",
        "rows",
        "cost",
        "start",
    )
    chunks_df = repair_conversations(
        input_df.repartition(5), costs, whole_turns, piece_turns
    )
    assert_rows_equal(
        build_repair_report(chunks_df), build_expected_reports(rows, costs)
    )


def test_returns_expected_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello!"),
        (1, 2, "user", "  "),
        (1, 5, "assistant", "What is two and two?"),
        (1, 6, "assistant", "Four."),
    ]
    (chunk,) = records(
        repair_conversations(literal_table(spark, rows, CONVERSATION_SCHEMA))
    )
    assert [chunk[column] for column in ("audit", "cost", "gaps", "illegal")] == [
        "KIKDRK",
        10,
        2,
        2,
    ]
    assert [tuple(turn.values()) for turn in chunk["turns"]] == [
        (0, "system", "Be brief."),
        (None, "user", ""),
        (1, "assistant", "Hello!"),
        (5, "user", "What is two and two?"),
        (6, "assistant", "Four."),
    ]


def test_long_conversation_is_repaired_in_bounded_chunks(spark):
    turn = F.col("id")
    role = F.when(turn % 2 == 0, "user").otherwise("assistant")
    turns_df = spark.range(20_000).filter(turn % 1000 != 501)
    input_df = turns_df.select(
        F.lit(1), turn, role, F.format_string("Turn %d.", turn)
    ).toDF(*CONVERSATION_SCHEMA)
    chunks_df = repair_conversations(input_df).cache()
    assert chunks_df.agg(F.max(F.size("turns"))).first()[0] <= 33
    expected = (20, 20, 60, ("K" * 501 + "I" + "K" * 498) * 20)
    assert collect_sorted_tuples(
        build_repair_report(chunks_df), "gaps", "illegal", "cost", "audit"
    ) == [expected]


def test_very_long_texts_are_shuffled_once(spark):
    rows = [(1, turn, "user", "word " * 1_000_000 + "end.") for turn in range(3)]
    chunks_df = repair_conversations(literal_table(spark, rows, CONVERSATION_SCHEMA))
    assert (
        get_physical_plan(chunks_df).count("Exchange")
        == get_physical_plan(chunks_df).count("ArrowEvalPython")
        == 1
    )
    assert_rows_equal(build_repair_report(chunks_df), build_expected_reports(rows))


def test_empty_input_produces_empty_report(spark):
    assert build_repair_report(
        repair_conversations(literal_table(spark, [], CONVERSATION_SCHEMA))
    ).isEmpty()
