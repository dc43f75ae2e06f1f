"""Repair conversation roles at minimum edit cost and render the result as training text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricepanel.llm.chat_repair import (
    ASSISTANT,
    ROLE_NAMES,
    START,
    STATES,
    SYSTEM,
    UNKNOWN,
    USER,
    RepairCosts,
    ChatRepairer,
    find_closing_turns,
)
from pricepanel.operators.ordering import with_row_number
from pricepanel.sources.storage import materialize

# Aliases that public chat datasets use for the three roles.
ROLE_ALIASES = {
    "system": SYSTEM,
    "developer": SYSTEM,
    "user": USER,
    "human": USER,
    "prompter": USER,
    "assistant": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}

_TURN_ORDER = ["unnumbered", "turn", "role", "text"]
_PART_KEY = ["conversation", "part"]
_RENDERED_SCHEMA = """part long, text string, assistant_spans array<struct<start: long, end: long>>,
    roles array<string>, n_turns long, n_merged long, n_relabelled long, n_inserted long,
    repair_cost double"""


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, defaulting to ChatML. ``joiner`` separates merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    # Escaped in turn text with a space after the first character, to prevent boundary injection.
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, text: str) -> str:
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


class _TranscriptBuilder:
    """Accumulates the rendered text of one part and tracks its assistant spans."""

    def __init__(self, template: ChatTemplate, state: int):
        self.template, self.state = template, state
        self.pieces = []
        self.length = 0
        self.spans = []
        self.roles = []

    def write(self, text: str) -> None:
        start, self.length = self.length, self.length + len(text)
        self.pieces.append(text)
        if self.state == ASSISTANT and text:
            if self.spans and self.spans[-1][1] == start:
                start = self.spans.pop()[0]
            self.spans.append((start, self.length))

    def close_turn(self) -> None:
        if self.state != START:
            self.write(self.template.closing)
        self.state = START

    def open_turns(self, roles: Iterable[int]) -> None:
        for role in roles:
            self.close_turn()
            self.write(self.template.opening.format(role=ROLE_NAMES[role]))
            self.roles.append(ROLE_NAMES[role])
            self.state = role


def _render(
    repairer: ChatRepairer, template: ChatTemplate, part: dict
) -> Iterator[dict]:
    roles = [turn["role"] for turn in part["turns"]]
    states = repairer.cheapest_states(
        repairer.turn_costs[roles], part["enter"], part["leave"]
    )
    edits = [
        repairer.edits[role][src][dst]
        for role, src, dst in zip(roles, states, states[1:])
    ]
    transcript = _TranscriptBuilder(template, part["enter"])
    for turn, edit, role in zip(part["turns"], edits, states[1:]):
        if not edit.merged:
            transcript.open_turns([*edit.inserted, role])
        elif turn["text"]:
            transcript.write(template.joiner)
        transcript.write(template.defused(turn["text"]))
    is_last = part["leave"] is None
    if is_last:
        transcript.open_turns(find_closing_turns(states[-1]))
        transcript.close_turn()
    n_merged = sum(edit.merged for edit in edits)
    yield {
        "part": part["part"],
        "text": "".join(transcript.pieces),
        "assistant_spans": transcript.spans,
        "roles": transcript.roles,
        "n_turns": len(roles),
        "n_merged": n_merged,
        "n_relabelled": sum(role != state for role, state in zip(roles, states[1:])),
        "n_inserted": len(transcript.roles) - len(roles) + n_merged,
        "repair_cost": sum(e.cost for e in edits)
        + is_last * repairer.closing_costs[states[-1]],
    }


def _map_parts(
    parts: DataFrame, map_fn: Callable[[dict], Iterable], output_ddl: str
) -> DataFrame:
    schema = StructType([parts.schema["conversation"], *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), 256):
                chunk = batch.slice(offset, 256).to_pylist()
                rows = [part | row for part in chunk for row in map_fn(part)]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return parts.mapInArrow(map_batches, schema)


def _with_default_boundary_states(parts: DataFrame) -> DataFrame:
    return parts.withColumns({"enter": F.lit(START), "leave": F.lit(None).cast("int")})


def _with_boundary_states(
    parts: DataFrame,
    get_step_costs: Callable[[dict], np.ndarray],
    n_parts: int,
    fan_in: int,
    repairer: ChatRepairer,
) -> DataFrame:
    """Add each part's entry and exit states on its conversation's minimum-cost repair path.

    Uses a tree reduction: up to ``fan_in`` parts become the steps of one parent part, recursively,
    until a single part remains.
    """
    if n_parts <= 1:
        return _with_default_boundary_states(parts)

    def get_member_costs(group: dict) -> np.ndarray:
        costs = [member["costs"] for member in group["members"]]
        return np.reshape(costs, (-1, len(STATES), len(STATES)))

    def combine_costs(part: dict) -> Iterator[dict]:
        yield {"costs": repairer.combined(get_step_costs(part)).ravel()}

    def propagate_states(group: dict) -> Iterator[dict]:
        states = repairer.cheapest_states(
            get_member_costs(group), group["enter"], group["leave"]
        )
        for member, entry_state, exit_state in zip(
            group["members"], states, states[1:]
        ):
            is_last = group["leave"] is None and member is group["members"][-1]
            yield {
                "part": member["part"],
                "enter": entry_state,
                "leave": None if is_last else exit_state,
            }

    groups = (
        _map_parts(parts, combine_costs, "part long, costs array<double>")
        .groupBy("conversation", F.expr(f"part div {fan_in} AS part"))
        .agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("members"))
    )
    groups = _with_boundary_states(
        materialize(groups, "costs"),
        get_member_costs,
        -(-n_parts // fan_in),
        fan_in,
        repairer,
    )
    return parts.join(
        _map_parts(groups, propagate_states, "part long, enter int, leave int"),
        _PART_KEY,
    )


def _collect_parts(turns: DataFrame, part: Column) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER)))
    return turns.groupBy("conversation", part.alias("part")).agg(
        sorted_turns.alias("turns")
    )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as valid conversations.

    Repair merges a turn into the previous one, relabels it, or inserts empty turns, minimizing the
    total cost per conversation; no text is dropped. The result has one row per ``part`` of up to
    ``turns_per_part`` input turns, so typically one per conversation. Concatenating ``text`` in
    part order gives the full transcript. ``assistant_spans`` holds the character ranges to train
    on, ``roles`` lists the turns opened in the part, and the counts and ``repair_cost`` summarize
    the edits.

    Turns are sorted by number (nulls last), then role (system, user, assistant), then text.
    Duplicate rows are separate turns. Null text is treated as empty, and a role that is null or not
    in :data:`ROLE_ALIASES` is always relabelled. Rows with a null id form one conversation. Other
    columns are ignored, and empty input returns an empty result.
    """
    if turns_per_part < 2:
        raise ValueError("A part needs room for at least two turns")
    alias_map = F.create_map(
        *(F.lit(item) for pair in ROLE_ALIASES.items() for item in pair)
    )
    role = F.try_element_at(alias_map, F.lower(F.trim("role")))
    turns = conversations.select(
        # Wrap the id in a struct to make joins and grouping null-safe.
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(role, F.lit(UNKNOWN)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turn_counts = turns.groupBy("conversation").count()
    long_chats = materialize(
        turn_counts.where(F.col("count") > turns_per_part), "long-chats"
    )
    max_turns = long_chats.agg(F.max("count")).first()[0]
    repairer = ChatRepairer(costs)

    # Join on the raw id rather than the grouping key, so that Spark can split skewed partitions.
    long_chats = long_chats.select("conversation.conv_id")
    join_cond = F.expr("conversation.conv_id <=> conv_id")
    parts = _with_default_boundary_states(
        _collect_parts(turns.join(long_chats, join_cond, "anti"), F.expr("0L"))
    )
    if max_turns:
        numbered = with_row_number(
            turns.join(long_chats, join_cond, "semi"),
            "place",
            "conversation",
            _TURN_ORDER,
        )
        split_parts = _collect_parts(
            numbered, F.expr(f"(place - 1) div {turns_per_part}")
        )
        split_parts = _with_boundary_states(
            materialize(split_parts, "chat-parts"),
            lambda part: repairer.turn_costs[[turn["role"] for turn in part["turns"]]],
            -(-max_turns // turns_per_part),
            turns_per_part,
            repairer,
        )
        parts = parts.unionByName(split_parts)
    rendered = _map_parts(parts, partial(_render, repairer, template), _RENDERED_SCHEMA)
    return rendered.select("conversation.conv_id", *rendered.columns[1:])
