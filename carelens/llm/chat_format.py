"""Formatting conversations for training from a declarative template, with DataFrame functions only."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around each role's text, which roles are learnt from, and which role may follow which.

    ``turns`` gives the control strings before and after a text. ``other`` does so for
    roles not named there, whose name comes first. ``follows`` is a state machine: a
    conversation starts in state ``start`` and each turn moves it to the state of its role.
    """

    turns: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learnt: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    @property
    def _controls(self) -> str:
        """Pattern parts: the first character of a control string, escape marks, and its rest."""
        every = sorted({c for pair in self.turns.values() for c in pair} | set(self.other))
        return "|".join(rf"(?<={re.escape(c[0])})(\\*)(?={re.escape(c[1:])})" for c in every)

    def escape(self, text: Column) -> Column:
        """Put one more backslash behind the first character of each control string in a text."""
        return F.regexp_replace(text, self._controls, r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._controls.replace(r"(\\*)", r"\\(\\*)"), "".join(
            f"${i + 1}" for i in range(self._controls.count("|") + 1)))

    def segments(self, role: Column, text: Column) -> Column:
        """The turn as segments of text with a flag for those that count in the loss."""
        before, after = F.lit(None), F.lit(None)
        for name, (start, end) in self.turns.items():
            before, after = F.when(role == name, start).otherwise(before), F.when(role == name, end).otherwise(after)
        start, says, end = self.other
        before = F.coalesce(before, F.concat(F.lit(start), self.escape(role), F.lit(says)))
        parts = ((before, F.lit(False)), (self.escape(text), role.isin(*self.learnt)), (F.coalesce(after, F.lit(end)), F.lit(False)))
        return F.array(*[F.struct(part.alias("text"), flag.alias("loss")) for part, flag in parts])


def format_chats(turns: DataFrame, template: ChatTemplate, *, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Return ``id_col, valid, segments`` with one row for each conversation.

    Turns are ordered by number, then role and text; null roles and texts count
    as empty. ``valid`` tells whether the turns follow the template's state machine;
    conversations that don't are formatted all the same. Rows without a conversation id form one conversation.
    """
    said = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    chats = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(said)).alias("said"))
    follows = F.create_map(*[x for state, after in template.follows.items()
                             for x in (F.lit(state), F.array(*map(F.lit, after)))])
    last = F.aggregate("said", F.lit("start"), lambda state, turn: F.when(
        F.coalesce(F.array_contains(follows[state], turn["role"]), F.lit(False)), turn["role"]).otherwise("invalid"))
    return chats.select(id_col, (last != "invalid").alias("valid"), F.flatten(
        F.transform("said", lambda turn: template.segments(turn["role"], turn["text"]))).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: Column, template: ChatTemplate) -> Column:
    """All text that counts in the loss, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``."""
    marks = [*template.turns.values(), (template.other[0], template.other[2])]
    found = F.regexp_extract_all(formatted, F.lit("(?s)" + "|".join(
        f"{re.escape(start)}.*?{re.escape(end)}" for start, end in marks)), 0)

    def turn(part):
        start, says, end = template.other
        role = F.substring_index(F.substring(part, F.lit(len(start) + 1), F.length(part)), says, 1)
        head, tail = F.length(role) + len(start) + len(says), F.lit(len(end))
        role = template.unescape(role)
        for name, (start, end) in template.turns.items():
            here = part.startswith(start)
            role = F.when(here, name).otherwise(role)
            head, tail = F.when(here, len(start)).otherwise(head), F.when(here, len(end)).otherwise(tail)
        return F.struct(role.alias("role"), template.unescape(
            F.substring(part, head + 1, F.length(part) - head - tail)).alias("text"))

    return F.transform(found, turn)
