"""Training examples from conversations by prefix-target expansion.

Every assistant turn becomes an example of its own: the turns before it are the
context, and only the reply is trained on. What follows the last reply becomes
one more example that trains nothing, so that every turn is in the output.

A turn is written as opening, role, separator, text and closing. A control string
inside a role or text gets a backslash after its first character, and one more if
it has some there already; taking one away gives the text back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"


@dataclass(frozen=True)
class Template:
    """The control strings around turns, and ``reserved`` ones that tokenizers know besides.

    The first character of a control string must not occur later in any of
    them, so that two of them never overlap in a text.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        firsts = {c[:1] for c in self.controls}
        if "" in firsts or any(first in c[1:] for first in firsts | {"\\"} for c in self.controls):
            raise ValueError("a control string's first character may stand only at the start of one, and none may hold a backslash")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def _inside(self, backslash: str) -> str:
        """Where a control string goes on after its first character, with any number of backslashes between."""
        return "|".join(rf"(?<={re.escape(c[0])}){backslash}(?=\\*+{re.escape(c[1:])})" for c in self.controls)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(r"\\"), "")

    def read_turns(self, text: Column) -> Column:
        """The (role, text) of every turn of an example, as they were before formatting."""

        def turn(written: Column) -> Column:
            role = F.substring_index(written, self.separator, 1)
            said = F.substring_index(F.substring_index(written, self.separator, -1), self.closing, 1)
            return F.struct(self.unescape(role).alias("role"), self.unescape(said).alias("text"))

        pieces = F.split(text, re.escape(self.opening))
        return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def training_examples(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, target, text, loss_start, loss_end): an example for each assistant turn of ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns don't matter.
    target is the reply's number among the turns of its conversation, from 1,
    and the code points of text from loss_start up to loss_end are the reply.
    An example for what follows the last reply has no target and an empty span.

    A null role or text counts as empty. Turns come in order of turn, nulls
    first, then role and text; repeated rows stay. Rows without conv_id belong
    to no conversation and are left out. The text of all examples grows with
    the square of a conversation's turns, but one example is made at a time.
    """
    text = lambda name: template.escape(F.coalesce(F.col(name), F.lit("")))
    said = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.struct("turn", text("role").alias("role"), text("text").alias("text")).alias("t"))
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(template.opening), t["role"], F.lit(template.separator), t["text"], F.lit(template.closing)))
    is_reply = lambda k: F.get("turns", k - 1)["role"] == ASSISTANT
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda k: is_reply(k) | (k == F.size("turns")))
    each = whole.select("conv_id", "turns", written.alias("written"), F.explode(ends).alias("upto"))
    length = F.length("text").cast("long")
    reply = F.when(is_reply(F.col("upto")), F.length(F.get("turns", F.col("upto") - 1)["text"]))
    each = each.select("conv_id", "upto", reply.alias("reply"), F.array_join(F.slice("written", 1, F.col("upto")), "").alias("text"))
    end = F.when(F.col("reply").isNull(), length).otherwise(length - len(template.closing))
    return each.select(
        "conv_id",
        F.when(F.col("reply").isNotNull(), F.col("upto")).alias("target"),
        "text",
        (end - F.coalesce("reply", F.lit(0))).alias("loss_start"),
        end.alias("loss_end"),
    )


def trained_text(template: Template = Template()) -> Column:
    """The text under an example's loss mask, as it was before formatting."""
    return template.unescape(F.substring("text", F.col("loss_start").cast("int") + 1, (F.col("loss_end") - F.col("loss_start")).cast("int")))
