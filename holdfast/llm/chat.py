"""Conversation formatting for fine-tuning, driven by a declarative template.

The template is a finite-state machine. Each turn transitions to its role's state, which defines the segments to emit,
their loss mask, and the roles allowed next. Because a state depends on a single turn, building segments is a
projection, and turn order is validated on range-sorted rows without the text column. Neither step collects a
conversation into one row, regardless of length; only ``format_conversations`` does, as it returns one row for each.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role or text is treated
as empty. Turns are ordered by ``turn``, nulls last, then by role and text; duplicate rows are separate turns. Rows
with a null ``conv_id`` form one conversation.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.llm.corpus import text_or_empty
from holdfast.operators.ordering import with_global_row_number


@dataclass(frozen=True)
class RoleState:
    """A role's header, its allowed next roles, and whether its text is trained on or can end a conversation."""

    header: str
    next_roles: tuple[str, ...]
    loss: bool = False
    final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as its state's header, its escaped text and the footer.

    Within a text, the escape character and control strings are replaced by the escape character plus a digit, so the
    text cannot inject turn boundaries. An unknown role is rendered between the ``other_role`` prefix and suffix.
    """

    states: Mapping[str, RoleState]
    first_roles: tuple[str, ...]
    footer: str
    other_role: tuple[str, str]
    controls: tuple[str, ...]
    escape_character: str = "\\"
    loss_on_footer: bool = False

    def __post_init__(self) -> None:
        headers = [
            self.other_role[0],
            *(state.header for state in self.states.values()),
        ]
        if sum(
            header.startswith(other) for header in headers for other in headers
        ) > len(headers):
            raise SettingsError("No header may begin with another")
        if not all(
            any(control in suffix for control in self.controls)
            for suffix in (self.footer, self.other_role[1])
        ):
            raise SettingsError(
                "The footer and the end of an unknown role must each contain a control string"
            )
        if len(self.controls) > 9 or set("".join(self.controls)) & {
            self.escape_character,
            *"0123456789",
        }:
            raise SettingsError(
                "Use at most nine control strings, without digits or the escape character"
            )

    def escape(self, text: Column) -> Column:
        return reduce(lambda acc, pair: F.replace(acc, *pair), self._codes(), text)

    def unescape(self, text: Column) -> Column:
        return reduce(
            lambda acc, pair: F.replace(acc, *pair[::-1]), self._codes()[::-1], text
        )

    def of_state(self, role: Column, getter: Callable[[RoleState], object]) -> Column:
        """Look up an attribute of the role's state; return null for an unknown role."""
        return F.coalesce(
            *(
                F.when(role == name, F.lit(getter(state)))
                for name, state in self.states.items()
            )
        )

    def _codes(self) -> list[tuple[Column, Column]]:
        reserved = (self.escape_character, *self.controls)
        return [
            (F.lit(string), F.lit(f"{self.escape_character}{digit}"))
            for digit, string in enumerate(reserved)
        ]


DEFAULT_TEMPLATE = ChatTemplate(
    states={
        "system": RoleState("### System: ", next_roles=("user",)),
        "user": RoleState("### User: ", next_roles=("assistant",)),
        "assistant": RoleState(
            "### Assistant: ", next_roles=("user", "tool"), loss=True, final=True
        ),
        "tool": RoleState("### Tool: ", next_roles=("assistant", "tool")),
    },
    first_roles=("system", "user"),
    footer="</turn>\n",
    other_role=("### Role ", " ###: "),
    controls=("###", "</turn>"),
)


def turn_segments(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role`` and ``segments`` per turn. A segment has ``text`` and a ``loss`` flag."""
    role = _role()
    fallback_header = F.concat(
        F.lit(template.other_role[0]),
        template.escape(role),
        F.lit(template.other_role[1]),
    )
    loss = F.coalesce(template.of_state(role, lambda state: state.loss), F.lit(False))
    parts = [
        (
            F.coalesce(
                template.of_state(role, lambda state: state.header), fallback_header
            ),
            F.lit(False),
        ),
        (template.escape(text_or_empty()), loss),
        (F.lit(template.footer), loss & F.lit(template.loss_on_footer)),
    ]
    segments = F.array(
        *(F.struct(text.alias("text"), flag.alias("loss")) for text, flag in parts)
    )
    return turns.select(
        "conv_id", "turn", role.alias("role"), segments.alias("segments")
    )


def validate_turns(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return ``n_violations``, ``first_violation`` (a turn number), ``complete`` and ``valid`` per conversation.

    A violation is a turn that the previous state does not allow, or whose number is null or duplicated. A conversation
    is complete if it ends in a final state, and valid if it is complete and has no violations.
    """
    steps = turns.select("conv_id", "turn", _role().alias("role"))
    steps = with_global_row_number(
        steps, ["conv_id", F.col("turn").asc_nulls_last(), "role"]
    )
    lagged = steps.select(
        (F.col("place") + 1).alias("place"),
        F.struct("conv_id", "turn", "role").alias("before"),
    )
    previous = F.col("before")
    same_conversation = previous.isNotNull() & previous["conv_id"].eqNullSafe(
        F.col("conv_id")
    )
    next_roles = template.of_state(
        previous["role"], lambda state: list(state.next_roles)
    )
    allowed_roles = F.when(same_conversation, next_roles).otherwise(
        F.lit(list(template.first_roles))
    )
    in_sequence = F.when(same_conversation, F.col("turn") > previous["turn"]).otherwise(
        F.isnotnull("turn")
    )
    is_violation = ~F.coalesce(
        F.array_contains(allowed_roles, F.col("role")) & in_sequence, F.lit(False)
    )
    is_final = F.coalesce(
        template.of_state(F.col("role"), lambda state: state.final), F.lit(False)
    )
    return (
        steps.join(lagged, "place", "left")
        .groupBy("conv_id")
        .agg(
            F.count_if(is_violation).alias("n_violations"),
            F.min(F.when(is_violation, F.col("turn"))).alias("first_violation"),
            F.max_by(is_final, "place").alias("complete"),
        )
        .withColumn("valid", F.col("complete") & (F.col("n_violations") == 0))
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return the validation result, ``segments`` and ``formatted`` text of each conversation, valid or not."""

    def add_sort_key(turn: Column) -> Column:
        text = template.unescape(turn["segments"][1]["text"])
        return F.struct(
            F.isnull(turn["turn"]),
            turn["turn"],
            turn["role"],
            text,
            turn["segments"].alias("segments"),
        )

    # Wrapping the id in an array makes the join null-safe while reusing the partitioning of the grouped texts.
    join_key = F.array("conv_id").alias("conversation")
    sorted_turns = F.sort_array(
        F.transform(F.collect_list(F.struct("turn", "role", "segments")), add_sort_key)
    )
    conversations = (
        turn_segments(turns, template)
        .groupBy(join_key)
        .agg(sorted_turns.alias("turns"))
    )
    validation_results = validate_turns(turns, template)
    return (
        conversations.join(validation_results.select("*", join_key), "conversation")
        .select(
            *validation_results.columns, F.flatten("turns.segments").alias("segments")
        )
        .withColumn("formatted", F.array_join("segments.text", ""))
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def drop_prefix(string: Column, n_chars: Column | int) -> Column:
        return F.substr(string, F.lit(n_chars) + 1)

    def build_turn(role: Column, escaped: Column) -> Column:
        return F.struct(role.alias("role"), template.unescape(escaped).alias("text"))

    def parse_block(block: Column) -> Column:
        prefix, suffix = template.other_role
        head = F.substring_index(block, suffix, 1)
        fallback = build_turn(
            template.unescape(drop_prefix(head, len(prefix))),
            drop_prefix(block, F.length(head) + len(suffix)),
        )
        known_role_cases = [
            F.when(
                block.startswith(state.header),
                build_turn(F.lit(role), drop_prefix(block, len(state.header))),
            )
            for role, state in template.states.items()
        ]
        return F.coalesce(*known_role_cases, fallback)

    return F.transform(
        F.array_remove(F.split(formatted, f"\\Q{template.footer}\\E"), ""), parse_block
    )


def loss_text(segments: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Concatenate the segments that contribute to the loss, in order, and unescape the result."""
    return template.unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _role() -> Column:
    return F.coalesce(F.col("role").cast("string"), F.lit(""))
