"""Chat formatting: repair the roles of each conversation at minimum cost, then render it with a template.

Conversations are split into parts with a bounded number of turns, so none has to fit in a single task. The parts of
a long conversation are summarized as cost matrices, which are tree-reduced to find the state at each boundary.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from commitlake.llm.role_repair import (
    ASSISTANT,
    ROLE_NAMES,
    START,
    SYSTEM,
    UNKNOWN,
    USER,
    RepairCosts,
    RoleRepair,
    chain,
)
from commitlake.operators.lookup import LookupTable
from commitlake.operators.skew import running_sum
from commitlake.scratch import materialize, materialize_with_count

TURNS_PER_PART = 64
# Names used for each role in public chat datasets.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "bot", "gpt", "model"),
}

_MATRIX_TYPE = "ARRAY<ARRAY<DOUBLE>>"
_RENDERED_SCHEMA = """
    text STRING, roles ARRAY<STRING>, assistant_spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>,
    turns INT, merges INT, relabels INT, insertions INT, cost BIGINT"""


@dataclass(frozen=True)
class ChatTemplate:
    """Message format, ChatML by default. Merged turns are joined with ``separator``."""

    opening: str = "<|im_start|>"
    header: str = "{role}\n"
    closing: str = "<|im_end|>"
    trailer: str = "\n"
    separator: str = "\n\n"

    def start(self, role: int) -> str:
        """Return the message prefix for ``role``."""
        return self.opening + self.header.format(role=ROLE_NAMES[role])

    def content(self, text: str | None) -> str:
        """Escape markers in a turn's text with a space after their first character, to prevent message injection."""
        text = text or ""
        for marker in filter(None, (self.opening, self.closing)):
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as valid conversations. No turn is dropped.

    Return one row per conversation, or one per ``part`` if it has more than ``turns_per_part`` turns; concatenating its
    ``parts`` gives the full text. Along with ``text``, each row lists the ``roles`` of the messages that start in
    it and the character ranges of assistant content, as ``assistant_spans``. It also counts its ``turns`` and the
    ``merges``, ``relabels`` and empty ``insertions`` applied, whose total ``cost`` across all parts is minimal.

    Null or unknown roles are relabelled, null text is treated as empty, and long texts are not truncated. Null turn
    numbers sort last, and rows with a null ID form one conversation. Ties are ordered system, user, assistant,
    unknown, then by text. Duplicate rows count as separate turns. Empty input returns no rows. Other columns are
    ignored, regardless of their names.
    """
    if turns_per_part < 2:
        raise ValueError("A part must have room for two turns")
    repair = RoleRepair(costs)
    # Wrap the ID in a struct to make the join key null-safe.
    encoded = turns.select(
        F.struct("conv_id").alias("chat"), "turn", _encode_role().alias("role"), "text"
    )
    long_chat_counts = (
        encoded.groupBy("chat").count().where(f"count > {turns_per_part}")
    )
    long_chat_counts, max_turns = materialize_with_count(long_chat_counts, "max(count)")
    with_counts = LookupTable(long_chat_counts, ["chat"], load="count").attach_to(
        encoded, salt=["turn"]
    )

    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
    ).alias("turns")
    short_chats = with_counts.where("count IS NULL").groupBy("chat").agg(sorted_turns)
    parts = _with_default_boundary_states(
        short_chats.selectExpr("*", "0L AS part", "1L AS parts")
    )
    if max_turns:
        order = [F.asc_nulls_last("turn"), "role", "text"]
        numbered = running_sum(
            with_counts.where("count IS NOT NULL"),
            {"place": F.lit(1)},
            ["chat"],
            order,
            False,
        )
        part = F.expr(f"place div {turns_per_part} AS part")
        num_parts = F.expr(f"ceil(count / {turns_per_part}) AS parts")
        long_chat_parts = materialize(
            numbered.groupBy("chat", part, num_parts).agg(sorted_turns)
        )
        cost_matrix = _row_udf(
            lambda roles: chain([repair.turn_costs[role] for role in roles]),
            _MATRIX_TYPE,
        )("turns.role")
        part_costs = long_chat_parts.select("chat", "part", cost_matrix.alias("costs"))
        states = _compute_boundary_states(
            part_costs, math.ceil(max_turns / turns_per_part), turns_per_part, repair
        )
        parts = parts.unionByName(long_chat_parts.join(states, ["chat", "part"]))

    rendered = _row_udf(partial(render, template, repair), _RENDERED_SCHEMA)(
        "turns.role", "turns.text", "entry", "leave"
    )
    return parts.withColumn("rendered", rendered).select(
        "chat.conv_id", "part", "parts", "rendered.*"
    )


def render(
    template: ChatTemplate,
    repair: RoleRepair,
    roles: Sequence[int],
    texts: Sequence[str | None],
    entry: int = START,
    leave: int | None = None,
) -> dict:
    """Repair and render one part, from state ``entry`` to state ``leave`` (None for the end of the conversation)."""
    states = repair.cheapest_states(
        [repair.turn_costs[role] for role in roles], entry, leave
    )
    transitions = [
        repair.moves[prev_state][next_state]
        for prev_state, next_state in zip(states, states[1:], strict=False)
    ]
    trailing_roles = repair.endings[states[-1]] if leave is None else ()
    suffix = template.closing + template.trailer

    output, message_roles, spans = "", [], []
    for prev_state, next_state, transition, text in zip(
        states, states[1:], transitions, texts, strict=False
    ):
        if transition.merged:
            output += template.separator
        else:
            message_roles += [*transition.inserted, next_state]
            output += suffix * (prev_state != START) + suffix.join(
                map(template.start, [*transition.inserted, next_state])
            )
        content = template.content(text)
        if next_state == ASSISTANT and content:
            spans.append((len(output), len(output) + len(content)))
        output += content
    if leave is None:
        output += suffix + "".join(
            template.start(role) + suffix for role in trailing_roles
        )

    steps = zip(roles, states, states[1:], strict=False)
    return {
        "text": output,
        "roles": [ROLE_NAMES[role] for role in (*message_roles, *trailing_roles)],
        "assistant_spans": spans,
        "turns": len(roles),
        "merges": sum(transition.merged for transition in transitions),
        "relabels": sum(
            role != state for role, state in zip(roles, states[1:], strict=True)
        ),
        "insertions": sum(len(transition.inserted) for transition in transitions)
        + len(trailing_roles),
        "cost": sum(
            repair.turn_costs[role][prev_state][next_state]
            for role, prev_state, next_state in steps
        )
        + (repair.ending_costs[states[-1]] if leave is None else 0),
    }


def _compute_boundary_states(
    part_costs: DataFrame, max_parts: int, fan_in: int, repair: RoleRepair
) -> DataFrame:
    """Compute the minimum-cost ``entry`` and ``leave`` states for each ``part`` of a ``chat`` from its ``costs``."""
    sorted_costs = F.sort_array(F.collect_list(F.struct("part", "costs")))[
        "costs"
    ].alias("steps")
    groups = materialize(
        part_costs.groupBy("chat", F.expr(f"part div {fan_in}"))
        .agg(sorted_costs)
        .toDF("chat", "part", "steps")
    )
    if max_parts <= fan_in:
        with_states = _with_default_boundary_states(groups)
    else:
        group_costs = groups.select(
            "chat", "part", _row_udf(chain, _MATRIX_TYPE)("steps").alias("costs")
        )
        group_states = _compute_boundary_states(
            group_costs, math.ceil(max_parts / fan_in), fan_in, repair
        )
        with_states = groups.join(group_states, ["chat", "part"])

    def compute_part_states(
        matrices: list, entry: int, leave: int | None
    ) -> list[tuple[int, int | None]]:
        states = repair.cheapest_states(matrices, entry, leave)
        return list(zip(states, [*states[1:-1], leave], strict=False))

    states = _row_udf(compute_part_states, "ARRAY<STRUCT<entry: INT, leave: INT>>")(
        "steps", "entry", "leave"
    )
    exploded = with_states.select(
        "chat", "part", F.posexplode(states).alias("place", "states")
    )
    return exploded.selectExpr("chat", f"part * {fan_in} + place AS part", "states.*")


def _with_default_boundary_states(parts: DataFrame) -> DataFrame:
    return parts.selectExpr("*", f"{START} AS entry", "int(NULL) AS leave")


def _encode_role() -> Column:
    name = F.lower(F.trim("role"))
    return F.coalesce(
        *(F.when(name.isin(*aliases), role) for role, aliases in ROLE_ALIASES.items()),
        F.lit(UNKNOWN),
    )


def _row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on the values of each row."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    return F.arrow_udf(map_rows, return_type)
