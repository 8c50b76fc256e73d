"""Conversations as training texts, with a loss mask and placeholders for what is not text.

A turn's content is a list of typed parts. A visitor turns every part into a piece of text: texts with their control
strings escaped, images, audio and documents as placeholders, whose files and token counts are listed in order.
Everything is a Spark expression, so a conversation is formatted inside the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fields of a part and their types. A text needs ``text``, the others ``ref`` and what tells their size.
PART_FIELDS = {
    "kind": "string", "text": "string", "ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int",
}

#: Put after the first character of a control string inside a text, so that no tokenizer takes it for one.
_JOINER = "⁠"


@dataclass(frozen=True)
class Template:
    """The control strings around turns. ``reserved`` are further ones that texts must not bring in."""

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def _control(self, joined: str) -> str:
        """Pattern of the first character of a control string that ``joined`` and the rest of the string follow."""
        strings = [self.start, self.body, self.end, self.image, self.audio, self.document, *self.reserved]
        firsts = {s[0] for s in strings}
        if any(len(s) < 2 or firsts & set(s[1:]) or _JOINER in s for s in strings):
            raise ValueError("no control string may hold the first character of one further inside")
        rests = "|".join(f"{re.escape(s[0])}{joined}{_JOINER}*{re.escape(s[1:])}" for s in strings)
        return f"(?={rests})(.)"

    def escaped(self, text: Column) -> Column:
        """The text with a joiner more inside every control string; :meth:`plain` gives it back unchanged."""
        return F.regexp_replace(text, self._control(""), f"$1{_JOINER}")

    def plain(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control(_JOINER) + _JOINER, "$1")


@dataclass(frozen=True)
class PartVisitor:
    """What each kind of part becomes: a piece of text and the number of tokens that its placeholder stands for.

    An image has a token for every patch, audio one for every frame, a document a fixed number for every page.
    Sizes that are null count as nothing.
    """

    template: Template = Template()
    patch: int = 28
    frames_per_second: int = 25
    tokens_per_page: int = 256

    def image(self, part: Column) -> tuple[Column, Column]:
        return F.lit(self.template.image), F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch)

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit(self.template.audio), F.ceil(part["seconds"] * self.frames_per_second)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit(self.template.document), part["pages"].cast("bigint") * self.tokens_per_page

    def text(self, part: Column) -> tuple[Column, Column]:
        return self.template.escaped(F.coalesce(part["text"], F.lit(""))), F.lit(0)

    def visit(self, part: Column) -> Column:
        """Struct of ``piece``, ``kind``, ``ref`` and ``tokens``; a part of no known kind is a text."""
        piece, tokens = self.text(part)
        kind = F.lit("text")
        for name in ("image", "audio", "document"):
            this = part["kind"] == name
            other_piece, other_tokens = getattr(self, name)(part)
            piece, tokens = F.when(this, other_piece).otherwise(piece), F.when(this, other_tokens).otherwise(tokens)
            kind = F.when(this, F.lit(name)).otherwise(kind)
        return F.struct(piece.alias("piece"), kind.alias("kind"), part["ref"].alias("ref"),
                        F.coalesce(tokens, F.lit(0)).cast("bigint").alias("tokens"))


def text_parts(text: Column | str) -> Column:
    """Typed parts of a turn that is only a text."""
    given = {"kind": F.lit("text"), "text": F.col(text) if isinstance(text, str) else text}
    return F.array(F.struct(*[given.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in PART_FIELDS.items()]))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def formatted(conversations: DataFrame, parts: str | None = None, visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """One training text for each conversation: ``conv_id``, ``segments``, ``text`` and ``attachments``.

    ``conversations`` has a row for each turn: ``conv_id``, ``turn``, ``role`` and ``text``, or typed parts in the column
    ``parts``. ``segments`` are the pieces of the text in order, each with ``loss``: true for what an assistant said, and
    nothing else. ``attachments`` lists kind, ref and tokens of the placeholders in order.

    Turns are ordered by number, null first, and equal numbers by role and content; repeated rows are turns of their own.
    Null roles and texts are empty. Rows without ``conv_id`` make up one conversation. An empty table has no texts. A
    conversation is one row, so it must fit into one.
    """
    template = visitor.template
    content = F.coalesce(F.col(parts), F.array()) if parts else text_parts("text")
    turns = conversations.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.transform(content, visitor.visit).alias("parts"),
    ).alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def pieces(turn: Column) -> Column:
        spoken = turn["role"] == "assistant"
        head = F.concat(F.lit(template.start), template.escaped(turn["role"]), F.lit(template.body))
        return F.concat(
            F.array(_segment(head, F.lit(False))),
            F.transform(turn["parts"], lambda p: _segment(p["piece"], spoken & (p["kind"] == "text"))),
            F.array(_segment(F.lit(template.end), F.lit(False))),
        )

    others = F.filter(F.flatten(F.col("turns.parts")), lambda p: p["kind"] != "text")
    return turns.select(
        "conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"),
        F.transform(others, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens"))).alias("attachments"),
    ).select("conv_id", "segments", F.array_join("segments.text", "").alias("text"), "attachments")


def turns_of(text: Column | str, template: Template = Template()) -> Column:
    """Roles and texts read back from a formatted conversation."""
    turns = F.split(text, re.escape(template.end))
    marks = f"{re.escape(template.start)}|{re.escape(template.body)}"

    def read(turn: Column) -> Column:
        fields = F.split(turn, marks)
        return F.struct(template.plain(fields[1]).alias("role"), template.plain(fields[2]).alias("text"))

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), read)


def learned_text(segments: Column | str, template: Template = Template()) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.plain(s["text"])), "")
