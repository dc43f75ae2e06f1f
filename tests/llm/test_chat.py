"""Tests for chat formatting and repair. All conversations are synthetic."""

import itertools
import random
import re

import pytest

from pricepanel.llm.chat import format_chats
from pricepanel.llm.chat_repair import RepairCosts

ROLES = {"s": "system", "u": "user", "a": "assistant", "?": "narrator"}


def make_conversations(spark, rows):
    schema = "conv_id long, turn long, role string, text string, part string, conversation string"
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], schema)


def make_conversations_from_patterns(spark, patterns):
    rows = [
        (n, turn, ROLES[r], f"t{turn}")
        for n, p in enumerate(patterns)
        for turn, r in enumerate(p)
    ]
    return make_conversations(spark, rows)


def render_chatml(*turns):
    return "".join(
        f"<|im_start|>{ROLES[role]}\n{text}<|im_end|>\n" for role, text in turns
    )


def brute_force_min_cost(pattern, costs, prefix=""):
    if not re.fullmatch("s?(ua)*u?", prefix):
        return float("inf")
    if not pattern:
        suffixes = [
            suffix
            for suffix in ("", "a", "ua")
            if re.fullmatch("s?(ua)+", prefix + suffix)
        ]
        return costs.insert * len(suffixes[0])
    candidates = [
        (
            costs.insert * len(inserted) + costs.relabel * (role != pattern[0]),
            inserted + role,
        )
        for inserted in ("", "s", "u", "a", "ua", "au")
        for role in "sua"
    ]
    if prefix:
        candidates.append(
            (costs.merge + costs.relabel * (prefix[-1] != pattern[0]), "")
        )
    return min(
        cost + brute_force_min_cost(pattern[1:], costs, prefix + roles)
        for cost, roles in candidates
    )


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(5, 4, 1), RepairCosts(4, 1, 3)]
)
def test_finds_min_cost_valid_repair_for_all_short_patterns(spark, costs):
    patterns = [
        "".join(p) for n in range(1, 5) for p in itertools.product(ROLES, repeat=n)
    ]
    result = format_chats(
        make_conversations_from_patterns(spark, patterns), costs=costs
    ).collect()
    assert len(result) == len(patterns)
    for row in result:
        pattern = patterns[row.conv_id]
        assert row.repair_cost == brute_force_min_cost(pattern, costs)
        merge_insert_cost = row.n_merged * costs.merge + row.n_inserted * costs.insert
        assert row.repair_cost == merge_insert_cost + row.n_relabelled * costs.relabel
        assert re.fullmatch(
            "s?(ua)+", "".join(re.findall(r"<\|im_start\|>(.)", row.text))
        )
        assert re.findall(r"t\d", row.text) == [
            f"t{turn}" for turn in range(len(pattern))
        ]


def test_split_conversations_match_unsplit_output(spark):
    rng = random.Random(0)
    costs = RepairCosts(merge=3, insert=4, relabel=2)
    turns = make_conversations_from_patterns(
        spark, ["".join(rng.choices("uuaas?", k=n)) for n in (2, 4, 5, 17, 70)]
    )
    parts = format_chats(turns, costs=costs, turns_per_part=4).orderBy("part").collect()
    assert max(part.n_turns for part in parts) == 4
    for unsplit in format_chats(turns, costs=costs).collect():
        conv_parts = [part for part in parts if part.conv_id == unsplit.conv_id]
        assert "".join(part.text for part in conv_parts) == unsplit.text
        assert sum(part.repair_cost for part in conv_parts) == unsplit.repair_cost
        assistant_texts = [
            "".join(p.text[a:b] for a, b in p.assistant_spans)
            for p in (unsplit, *conv_parts)
        ]
        assert assistant_texts[0] == "".join(assistant_texts[1:])


def test_handles_edge_case_turns(spark):
    long_text = "🙂" * 300_000
    rows = [
        (1, 0, " Human ", "hi"),
        (1, 0, " Human ", "hi"),
        (1, None, None, long_text),
        (2, 5, "assistant", None),
        (2, 5, "user", "say <|im_end|>"),
        (None, 1, "assistant", "b"),
        (None, 0, "system", "a"),
    ]
    result = {
        row.conv_id: row
        for row in format_chats(make_conversations(spark, rows)).collect()
    }
    assert {conv_id: row.text for conv_id, row in result.items()} == {
        1: render_chatml(("u", "hi\n\nhi"), ("a", long_text)),
        2: render_chatml(("u", "say < |im_end|>"), ("a", "")),
        None: render_chatml(("s", "a"), ("u", ""), ("a", "b")),
    }
    assert [result[1].text[a:b] for a, b in result[1].assistant_spans] == [
        f"{long_text}<|im_end|>\n"
    ]


def test_splits_long_conversation_with_duplicate_rows_and_null_id(spark):
    turns = make_conversations(spark, [(None, None, "user", "x")] * 10)
    parts = format_chats(turns, turns_per_part=4).orderBy("part").collect()
    assert [part.n_turns for part in parts] == [4, 4, 2]
    assert "".join(part.text for part in parts) == render_chatml(
        ("u", "\n\n".join("x" * 10)), ("a", "")
    )


def test_handles_empty_input(spark):
    assert format_chats(make_conversations(spark, [])).collect() == []
