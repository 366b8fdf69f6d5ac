"""Conversations as training text, from a declarative template.

A template lists what a turn is made of: literals, the role and the text, and
which roles' text carries loss. A finite-state machine over the roles says
whether the turns come in a valid order. Control strings inside roles and texts
are escaped, so the output can be read back turn by turn.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line break inside a role, where a plain one would end the role.
ROLE_BREAK = "<|br|>"


@dataclass(frozen=True)
class ChatTemplate:
    """``parts`` of one turn in order: ``{role}``, ``{text}`` or a literal."""

    parts: tuple[str, ...] = (START, "{role}", "\n", "{text}", END + "\n")
    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    #: (state, role) -> next state; any other role in a state makes the order invalid.
    turns: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "instructed", ("start", "user"): "asked", ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered", ("answered", "user"): "asked",
        ("asked", "tool"): "asked", ("answered", "tool"): "asked"})
    final: tuple[str, ...] = ("answered",)


def escape(text: Column) -> Column:
    """Break every ``<|`` with a backslash; runs of backslashes there grow by one, so nothing is lost."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _order_is_valid(roles: Column, template: ChatTemplate) -> Column:
    moves = F.create_map(*[F.lit(x) for (state, role), to in template.turns.items() for x in (f"{state}>{role}", to)])
    state = F.aggregate(roles, F.lit(template.start), lambda at, role: F.coalesce(
        F.try_element_at(moves, F.concat(at, F.lit(">"), role)), F.lit("invalid")))
    return state.isin(*template.final)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``valid``, ``segments`` and ``formatted``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. ``segments`` holds the emitted pieces with their ``loss`` flag and
    ``formatted`` is their concatenation. Null texts and roles count as empty;
    turns with equal (or null, which come first) numbers are ordered by role,
    then text; repeated rows are repeated turns. Conversations in an invalid
    order are flagged, not dropped. A null ``conv_id`` is a conversation of its own.
    """
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-2**63)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def pieces(t: Column) -> Column:
        made = {"{role}": F.replace(escape(t["role"]), F.lit("\n"), F.lit(ROLE_BREAK)), "{text}": escape(t["text"])}
        return F.array(*[F.struct(
            made.get(part, F.lit(part)).alias("text"),
            (t["role"].isin(*template.loss_roles) if part == "{text}" else F.lit(False)).alias("loss"))
            for part in template.parts])

    return ordered.select(
        "conv_id", _order_is_valid(F.transform("turns", lambda t: t["role"]), template).alias("valid"),
        F.flatten(F.transform("turns", pieces)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_back(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a text formatted by the standard template."""
    blocks = F.split(formatted, r"<\|im_end\|>\n")

    def turn(block: Column) -> Column:
        cut = F.instr(block, "\n")
        return F.struct(
            unescape(F.replace(F.substr(block, F.lit(len(START) + 1), cut - len(START) - 1),
                               F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
            unescape(F.substr(block, cut + 1)).alias("text"))

    return F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turn)


def format_report(turns: DataFrame) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from what was written.

    ``turns_sha256`` covers role and text of each turn, each followed by a line
    break; ``loss_sha256`` covers the unescaped text that carries loss.
    """
    made = format_conversations(turns)
    turn_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss_text = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return made.withColumn("turns", read_back(F.col("formatted"))).withColumn("loss_text", loss_text).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turn_text, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"), "valid")
