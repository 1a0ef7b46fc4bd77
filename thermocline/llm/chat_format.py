"""Conversations as training text: control marks around each turn, typed parts
flattened into it, and a mask over what the model is to learn.

Every turn is formatted on its own row, so a conversation of any length never has
to fit into one string; its rows in order are the formatted conversation.
Control marks inside texts are escaped: ``<|`` becomes ``<\\|``, and ``<\\|`` one
backslash more, so that reading a turn back gives exactly what went in.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PART_TYPE = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
PATCH, AUDIO_TOKENS_PER_SECOND, TOKENS_PER_PAGE = 14, 25, 1024


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def escaped_role(role: Column) -> Column:
    """On one line, whatever the role holds."""
    line = F.replace(F.coalesce(role, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return escaped(F.replace(line, F.lit("\n"), F.lit("\\n")))


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


#: What a part of each type costs in tokens once the model has expanded it.
EXPANDED: dict[str, Callable[[Column], Column]] = {
    "image": lambda p: F.ceil(p.width / PATCH) * F.ceil(p.height / PATCH),
    "audio": lambda p: F.ceil(p.seconds * AUDIO_TOKENS_PER_SECOND),
    "document": lambda p: p.pages * TOKENS_PER_PAGE,
}


def visit_parts(parts: Column) -> tuple[Column, Column]:
    """Flatten an array of PART_TYPE: the text with a placeholder for every
    other part, in order, and an array of the attachments (part number, type,
    uri, tokens).  Types that aren't known get the placeholder ``<|file|>`` and
    no tokens; null sizes count as 0."""
    parts = F.coalesce(parts, F.array().cast(f"array<{PART_TYPE}>"))

    def visit(part: Column, text: Callable[[Column], Column], other: Callable[[Column, str], Column]) -> Column:
        cases = F.when(F.coalesce(part.type, F.lit("text")) == "text", text(part))
        for kind in EXPANDED:
            cases = cases.when(part.type == kind, other(part, kind))
        return cases.otherwise(other(part, "file"))

    def tokens(part: Column, kind: str) -> Column:
        return F.coalesce(EXPANDED[kind](part), F.lit(0)).cast("long") if kind in EXPANDED else F.lit(0).cast("long")

    content = F.array_join(F.transform(parts, lambda p: visit(p, lambda q: escaped(q.text), lambda _, kind: F.lit(f"<|{kind}|>"))), "")
    listed = F.transform(parts, lambda p, i: F.struct(
        i.alias("part"), p.type.alias("type"), p.uri.alias("uri"),
        visit(p, lambda _: F.lit(None).cast("long"), tokens).alias("tokens")))
    return content, F.filter(listed, lambda a: a.tokens.isNotNull())


def format_turns(turns: DataFrame, learnt_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``turns`` has a role and either ``parts`` (array of PART_TYPE) or
    ``text``.  Adds ``formatted``, ``attachments``, and ``loss_start`` and
    ``loss_end``: the code points of ``formatted`` under the loss mask, which are
    the content of learnt roles (equal for others).  Null roles and texts count
    as empty."""
    text_only = F.array(F.struct(F.lit("text").alias("type"), F.col("text") if "text" in turns.columns else F.lit(None).alias("text"),
                                 *[F.lit(None).alias(n) for n in ("uri", "width", "height", "seconds", "pages")]).cast(PART_TYPE))
    content, attachments = visit_parts(F.col("parts") if "parts" in turns.columns else text_only)
    head = F.concat(F.lit(START), escaped_role(F.col("role")), F.lit("\n"))
    learnt = F.coalesce(F.col("role").isin(*learnt_roles), F.lit(False))
    return (turns.withColumns({"_content": content, "_head": head, "attachments": attachments})
            .withColumns({"formatted": F.concat("_head", "_content", F.lit(END)), "loss_start": F.length("_head"),
                          "loss_end": F.length("_head") + F.when(learnt, F.length("_content")).otherwise(0)})
            .drop("_content", "_head"))


class _Digest:
    """Running digests of one conversation, read back from its formatted turns."""

    def __init__(self, conversation):
        self.conversation, self.turns, self.chars, self.loss_chars = conversation, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int, loss_end: int) -> None:
        role, content = formatted[len(START):-len(END)].split("\n", 1)
        self.turns += 1
        self.chars += len(formatted)
        self.all.update(f"{unescaped_role(role)}\n{unescaped(content)}\n".encode())
        learnt = unescaped(formatted[loss_start:loss_end])
        self.loss_chars += len(learnt)
        self.loss.update(learnt.encode())

    def row(self) -> tuple:
        return (self.conversation, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


DIGEST_COLUMNS = ("n_turns long", "turns_sha256 string", "loss_chars long", "loss_sha256 string", "formatted_chars long")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", *(c.split()[0] for c in DIGEST_COLUMNS)]
    current = None
    for batch in batches:
        types[0], done = batch.schema[0].type, []
        for conversation, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current.conversation != conversation:
                if current:
                    done.append(current.row())
                current = _Digest(conversation)
            current.add(*turn)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(current.row(), types)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back: per conversation its number
    of turns, the SHA-256 of role, line feed, text and line feed of every turn,
    length and SHA-256 of all text under the loss mask, and the length of the
    formatted text.

    ``turns`` has conv_id, turn, role and text.  Turns equal in number go by role
    and text; repeated rows are turns of their own.  A digest runs over a
    conversation in order, so one task reads it, turn by turn, and holds none.
    """
    formatted = format_turns(turns).select("conv_id", "turn", "formatted", "loss_start", "loss_end")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_end")
            .mapInArrow(_digests, ", ".join([f"conv_id {kind}", *DIGEST_COLUMNS])))
