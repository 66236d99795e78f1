"""Conversations of typed content parts as training text with a loss mask, and back.

A turn's parts are visited in order.  Texts are written with every control string inside
them escaped; images, audio and documents leave a placeholder, and what it refers to and how many
tokens it stands for are recorded beside the text.  Everything is a DataFrame operation.

``<s>[ROLE]system[/ROLE]Be brief.</s>[INST]What is this? [IMAGE]</s>[/INST]A heron.</s>``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn's content; sizes that don't apply to a part's kind are ignored.
PARTS = "array<struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
ATTACHED = ("image", "audio", "document")
START, END, BETWEEN_TEXTS = "<s>", "</s>", "[TEXT]"
#: Users and assistants have a mark of their own; other roles are written out.
MARKS = {"user": "[INST]", "assistant": "[/INST]"}
ROLE, ROLE_END = "[ROLE]", "[/ROLE]"
#: What follows the first character of a control string.
REST = r"(?=/?s>|/?INST\]|/?ROLE\]|TEXT\]|IMAGE\]|AUDIO\]|DOCUMENT\])"


def escape(text: Column) -> Column:
    """``text`` with one more backslash behind the first character of every control string, escaped ones included."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + REST, "$1$2")


def text_parts(text: Column) -> Column:
    """A plain text as the only part of its turn."""
    empty = [F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *empty)).cast(PARTS)


def placeholder_tokens(part: Column, patch: int, second: int, page: int) -> Column:
    """How many tokens a model puts in the place of an attachment; one at least, also if its size is unknown."""
    patches = F.ceil(part["width"] / patch) * F.ceil(part["height"] / patch)
    size = F.when(part["kind"] == "image", patches).when(part["kind"] == "audio", F.ceil(part["seconds"] * second)).otherwise(
        part["pages"].cast("long") * page)
    return F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long")


def visit_parts(parts: Column, head: Column, patch: int, second: int, page: int) -> Column:
    """``(content, texts, attachments)`` of one turn; ``texts`` and ``at`` are places in ``content``, which starts with ``head``."""
    texts, attachments = "array<struct<start: int, end: int>>", "array<struct<at: int, kind: string, ref: string, n_tokens: bigint>>"
    start = F.struct(head.alias("content"), F.array().cast(texts).alias("texts"), F.array().cast(attachments).alias("attachments"),
                     F.lit(False).alias("after_text"))

    def visit(done, part):
        attached = F.coalesce(part["kind"].isin(*ATTACHED), F.lit(False))
        before = F.concat(done["content"], F.when(done["after_text"] & ~attached, BETWEEN_TEXTS).otherwise(""))
        piece = F.when(attached, F.concat(F.lit("["), F.upper(part["kind"]), F.lit("]"))).otherwise(escape(F.coalesce(part["text"], F.lit(""))))
        at = F.length(before)
        span = F.array(F.struct(at.alias("start"), (at + F.length(piece)).alias("end"))).cast(texts)
        record = F.array(F.struct(at.alias("at"), part["kind"].alias("kind"), part["ref"].alias("ref"),
                                  placeholder_tokens(part, patch, second, page).alias("n_tokens"))).cast(attachments)
        return F.struct(F.concat(before, piece).alias("content"),
                        F.when(attached, done["texts"]).otherwise(F.concat(done["texts"], span)).alias("texts"),
                        F.when(attached, F.concat(done["attachments"], record)).otherwise(done["attachments"]).alias("attachments"),
                        (~attached).alias("after_text"))

    return F.aggregate(F.coalesce(parts, F.array().cast(PARTS)), start, visit)


def format_conversations(turns: DataFrame, patch: int = 14, second: int = 25, page: int = 600) -> DataFrame:
    """``(conv_id, formatted, loss, attachments)`` for each conversation in ``turns(conv_id, turn, role, parts)``.

    ``loss`` has for every turn the places of the texts to learn, which are the assistants'; places
    count characters within the turn.  ``attachments`` lists ``(turn, at, kind, ref, n_tokens)`` in
    order: an image has a token for every ``patch`` by ``patch`` pixels, audio ``second`` tokens a second and a
    document ``page`` tokens a page.

    Turns go by ``turn`` (nulls first), then by role and content; repeated rows are turns of their own.  A null role or
    text counts as empty, a turn without parts has no content, and parts of unknown kinds count as texts.
    Rows without ``conv_id`` make up one conversation.  A conversation is one row, so it has to fit into a task's memory.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.lit(None).cast("string")
    for name, mark in MARKS.items():
        head = F.coalesce(head, F.when(role == name, F.lit(mark)))
    head = F.coalesce(head, F.concat(F.lit(ROLE), escape(role), F.lit(ROLE_END)))
    visited = turns.select("conv_id", "turn", role.alias("role"), visit_parts(F.col("parts"), head, patch, second, page).alias("v"))
    loss = F.when(F.col("role") == "assistant", F.col("v.texts")).otherwise(F.slice("v.texts", 1, 0))
    each = F.struct("turn", "role", "v.content", loss.alias("loss"), "v.attachments")
    whole = visited.groupBy("conv_id").agg(F.sort_array(F.collect_list(each)).alias("turns"))
    attachments = F.flatten(F.transform("turns", lambda t, i: F.transform(t["attachments"], lambda a: F.struct(
        i.alias("turn"), a["at"].alias("at"), a["kind"].alias("kind"), a["ref"].alias("ref"), a["n_tokens"].alias("n_tokens")))))
    return whole.select("conv_id", F.concat(F.lit(START), F.array_join("turns.content", END), F.lit(END)).alias("formatted"),
                        F.col("turns.loss").alias("loss"), attachments.alias("attachments"))


def written_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, each with its mark and still escaped."""
    turns = F.split(F.substr(formatted, F.lit(len(START) + 1)), END)
    return F.slice(turns, 1, F.size(turns) - 1)


def read_turns(formatted: Column) -> Column:
    """``(role, text)`` of every turn of a formatted conversation; placeholders stay in the text, marks between texts go."""
    def read(turn):
        named = F.regexp_extract(turn, r"(?s)^\[ROLE\](.*?)\[/ROLE\]", 1)
        role, size = unescape(named), F.length(named) + len(ROLE + ROLE_END)
        for name, mark in MARKS.items():
            own = F.startswith(turn, F.lit(mark))
            role, size = F.when(own, name).otherwise(role), F.when(own, len(mark)).otherwise(size)
        text = F.replace(F.substr(turn, size + 1), F.lit(BETWEEN_TEXTS), F.lit(""))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(written_turns(formatted), read)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, one after another."""
    def learned(turn, spans):
        return F.array_join(F.transform(spans, lambda s: unescape(F.substr(turn, s["start"] + 1, s["end"] - s["start"]))), "")

    return F.array_join(F.zip_with(written_turns(formatted), loss, learned), "")
