"""Chat formatting: validate turn order with a state machine over roles, and render turns as template segments.

Input columns are `conv_id`, `turn`, `role` and `text`; any others are ignored. Only built-in functions are used.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import sanitised_text
from skyledger.operators.skew import join_lookup

_REJECTED_STATE = -1
_TURN_CHUNK_BITS = 12


def _default_transitions() -> dict[str, dict[str, str]]:
    return {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format, loss mask and allowed role transitions of a conversation. Defaults to ChatML.

    A turn is rendered as `turn_start`, the role, a newline, the text, `turn_end` and a newline. Roles and texts are
    escaped by doubling backslashes and inserting one after the first character of each marker and `reserved` string.
    `transitions` maps each state and allowed role to the next state. Its first key is the initial state.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_default_transitions
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        referenced = {
            state for targets in self.transitions.values() for state in targets.values()
        } | {*self.final_states}
        if undefined := referenced - self.transitions.keys():
            raise ValueError(
                f"states without an entry in transitions: {sorted(undefined)}"
            )
        for token in self.controls:
            suffixes = [token[i:] for i in range(1, len(token))]
            overlaps = any(
                other.startswith(s) or s.startswith(other)
                for other in self.controls
                for s in suffixes
            )
            if not suffixes or overlaps or {"\\", "\n"} & set(token):
                raise ValueError(
                    f"{token!r} cannot be told apart from the text around it"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for token in self.controls:
            text = F.replace(text, F.lit(token), F.lit(f"{token[0]}\\{token[1:]}"))
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's header, text and end marker segments, each with its `loss` flag."""
        is_loss_role = role.isin(*self.loss_roles)
        escaped_role = F.replace(self.escape(role), F.lit("\n"), F.lit("\\\n"))
        parts = [
            (F.concat(F.lit(self.turn_start), escaped_role, F.lit("\n")), F.lit(False)),
            (self.escape(text), is_loss_role),
            (F.lit(f"{self.turn_end}\n"), is_loss_role & self.loss_on_turn_end),
        ]
        return F.array(
            *[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts]
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the unescaped `role` and `text` of each turn."""
        turns = F.filter(
            F.split(formatted, re.escape(f"{self.turn_end}\n")), lambda turn: turn != ""
        )
        pattern = rf"(?s)^{re.escape(self.turn_start)}((?:[^\\\n]++|\\.)*+)\n(.*)"
        return F.transform(
            turns,
            lambda turn: F.struct(
                self.unescape(F.regexp_extract(turn, pattern, 1)).alias("role"),
                self.unescape(F.regexp_extract(turn, pattern, 2)).alias("text"),
            ),
        )


CHATML = ChatTemplate()


def format_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Return `conv_id`, `turn`, `role`, `segments` and the `check_turn_order` results for each input row.

    Null roles and texts are treated as empty. Turns of invalid conversations are still formatted, and rows with a
    null conversation id are invalid. Texts are never aggregated, so conversations can be of any length.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    cleaned = turns.select(
        "conv_id", "turn", role.alias("role"), sanitised_text().alias("text")
    )
    validated = join_lookup(
        cleaned,
        check_turn_order(turns, template),
        ["conv_id"],
        ["turn", "role", "text"],
        "left",
    )
    return validated.select(
        "conv_id",
        "turn",
        "role",
        template.segments(F.col("role"), F.col("text")).alias("segments"),
        *[F.coalesce(name, F.lit(False)).alias(name) for name in ("valid", "complete")],
        "first_bad_turn",
    )


def check_turn_order(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Validate turn order per `conv_id`, returning `valid`, `complete` and, if invalid, the `first_bad_turn`.

    A turn is invalid if its role is null or not allowed in the current state, or if its number is null or
    duplicated. Turn numbers may have gaps. A conversation is complete if it ends in a final state.

    Each chunk of turns is summarised as a mapping from start state to end state. These mappings compose, so long
    conversations use a tree reduction in which no group has more than 4,096 entries.
    """
    states = list(template.transitions)
    unique_turns = turns.groupBy(
        "conv_id", F.col("turn").cast("bigint").alias("place")
    ).agg(F.when(F.count("*") == 1, F.min("role").cast("string")).alias("role"))
    transitions = F.array(*[_transition(template, state) for state in states])
    chunks = unique_turns.select("conv_id", "place", transitions.alias("moves"))

    min_index, max_index = (
        bound or 0 for bound in turns.agg(F.min("turn"), F.max("turn")).first()
    )
    while max_index - min_index >= 2**_TURN_CHUNK_BITS:
        grouped = chunks.groupBy(
            "conv_id", F.shiftright("place", _TURN_CHUNK_BITS).alias("wider")
        )
        chunks = grouped.agg(
            _compose_transitions(len(states)).alias("moves")
        ).withColumnRenamed("wider", "place")
        min_index = min_index >> _TURN_CHUNK_BITS
        max_index = max_index >> _TURN_CHUNK_BITS
    outcomes = chunks.groupBy("conv_id").agg(
        _compose_transitions(1)[0].alias("outcome")
    )
    return outcomes.select(
        "conv_id",
        (F.col("outcome.state") != _REJECTED_STATE).alias("valid"),
        F.col("outcome.state")
        .isin(*map(states.index, template.final_states))
        .alias("complete"),
        F.col("outcome.bad_turn").alias("first_bad_turn"),
    )


def assemble_conversations(
    formatted_turns: DataFrame, turns_per_part: int | None = 1024
) -> DataFrame:
    """Aggregate formatted turns into one row per `conv_id` and `part`, with `segments`, `text` and validation results.

    Each part spans `turns_per_part` turn numbers to keep rows small; None puts the whole conversation in one part.
    Null turn numbers sort last. Ties are broken by role and then text, and duplicate rows are preserved.
    """
    part = (
        F.lit(0).cast("bigint")
        if turns_per_part is None
        else F.floor(F.col("turn") / turns_per_part)
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "segments"))
    )
    parts = formatted_turns.groupBy(
        "conv_id", part.alias("part"), "valid", "complete", "first_bad_turn"
    ).agg(F.flatten(sorted_turns["segments"]).alias("segments"))
    return parts.withColumn("text", F.array_join("segments.text", ""))


def _outcome(state: Column, bad_turn: Column | None = None) -> Column:
    return F.struct(
        state.alias("state"), F.lit(bad_turn).cast("bigint").alias("bad_turn")
    )


def _transition(template: ChatTemplate, state: str) -> Column:
    """Return the outcome of applying one turn to the state machine in `state`."""
    states = list(template.transitions)
    allowed_transitions = [
        F.when(
            F.isnotnull("place") & (F.col("role") == role),
            _outcome(F.lit(states.index(target))),
        )
        for role, target in template.transitions[state].items()
    ]
    return F.coalesce(
        *allowed_transitions, _outcome(F.lit(_REJECTED_STATE), F.col("place"))
    )


def _compose_transitions(state_count: int) -> Column:
    """Compose a group's chunk transitions in turn order, starting from each of the first `state_count` states."""
    chunks = F.sort_array(
        F.collect_list(F.struct(F.isnull("place"), "place", "moves"))
    )["moves"]

    def advance(outcome: Column, transitions: Column) -> Column:
        return F.when(outcome["state"] == _REJECTED_STATE, outcome).otherwise(
            F.get(transitions, outcome["state"])
        )

    return F.array(
        *[
            F.aggregate(chunks, _outcome(F.lit(state)), advance)
            for state in range(state_count)
        ]
    )
