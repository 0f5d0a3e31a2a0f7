"""Chat transcripts as training text, from a declarative template.

A state machine over roles checks the order of turns: its state is the last
role, and a table says which roles may follow. Each turn becomes segments with
a flag for the loss. Strings that control the format are escaped inside texts,
so that a text can't end its own turn, and can be restored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written and which of them are learned."""

    begin: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    #: Roles whose texts count for the loss.
    learned: tuple[str, ...] = ("assistant",)
    #: Roles that may follow a role; "" stands for the start.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    #: Control strings of this and other formats that texts may not contain.
    foreign: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def _pattern(self, bars: str) -> str:
        """A control string with ``bars`` after its first character, as three groups."""
        strings = (self.begin, self.middle, self.end, *self.foreign)
        first = "".join(re.escape(c) for c in sorted({s[0] for s in strings}))
        rest = "|".join(re.escape(s[1:]) for s in sorted(strings, key=len, reverse=True))
        return f"([{first}]){bars}({rest})"

    def escape(self, text: Column) -> Column:
        """Puts one more backslash after the first character of a control string."""
        return F.regexp_replace(text, self._pattern(r"(\\*)"), r"$1\\$2$3")

    def restore(self, text: Column) -> Column:
        """Undoes ``escape``."""
        return F.regexp_replace(text, self._pattern(r"\\(\\*)"), "$1$2$3")


CHAT = Template()


def format_turns(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Checks and formats each turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per input row: ``conv_id``, ``turn``, ``in_order`` (whether
    the role may follow the one before) and ``segments``, pieces of ``text`` with
    the flag ``learn``. A null role or text counts as empty, and an unknown role
    is never in order. Turns without a number come first; turns with the same
    number are ordered by role and text.
    """
    empty = F.lit("")
    rows = turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    state = F.coalesce(F.lag("role").over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")), empty)
    allowed = [(state == before) & F.col("role").isin(*after) for before, after in template.follows.items()]
    in_order = allowed[0]
    for rule in allowed[1:]:
        in_order = in_order | rule

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    head = F.concat(F.lit(template.begin), template.escape(F.col("role")), F.lit(template.middle))
    segments = F.array(
        segment(head, F.lit(False)),
        segment(template.escape(F.col("text")), F.col("role").isin(*template.learned)),
        segment(F.lit(template.end), F.lit(False)),
    )
    return rows.select("conv_id", "turn", "role", "text", in_order.alias("in_order"), segments.alias("segments"))


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One training text per conversation of ``turns``; see ``format_turns``.

    Returns ``conv_id``, ``valid`` (all turns in order), ``segments`` and
    ``formatted``, the segments' texts joined. Invalid conversations are
    formatted too, for the caller to drop or mend.
    """
    rows = format_turns(turns, template)
    parts = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "segments")))
    whole = rows.groupBy("conv_id").agg(F.every("in_order").alias("valid"), parts.alias("parts"))
    whole = whole.select("conv_id", "valid", F.flatten("parts.segments").alias("segments"))
    return whole.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The turns of a formatted text, restored: an array of ``role`` and ``text``."""
    pieces = F.split(formatted, re.escape(template.end), -1)

    def turn(piece: Column) -> Column:
        sides = F.split(piece, re.escape(template.middle), 2)
        role = F.substring(F.get(sides, 0), F.lit(len(template.begin) + 1), F.length(F.get(sides, 0)))
        return F.struct(template.restore(role).alias("role"), template.restore(F.get(sides, 1)).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def read_learned(segments: Column, template: Template = CHAT) -> Column:
    """All text under the loss flag, restored and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: template.restore(s["text"])), "")
