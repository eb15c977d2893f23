"""Conversations as training text, with a loss mask and references to attachments.

A turn's content is a list of typed parts. Each kind of part has its own way into the text: text is
escaped, an image, audio clip or document becomes a placeholder and is recorded as an attachment with
the number of tokens that it will expand to. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
PARTS = "array<struct<type:string,text:string,ref:string,units:int>>"

# What follows the first character of a control string: those of this template and of common others.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"
# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}


def escaped(text: Column) -> Column:
    """Break control strings inside a text by a backslash after their first character."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _kind(part: Column) -> Column:
    """The part's type if it is an attachment, otherwise NULL."""
    return F.when(part["type"].isin(*TOKENS_PER_UNIT), part["type"])


def _visit(parts: Column) -> Column:
    """Flatten parts into text, with a placeholder for each attachment.

    Texts are escaped only when an attachment or the end is reached, so that a control string cannot be put
    together from neighbouring parts.
    """
    nothing = F.lit("")

    def one(seen: Column, part: Column) -> Column:
        kind = _kind(part)
        said = F.when(part["type"] == "text", part["text"])
        done = F.when(kind.isNull(), seen["done"]).otherwise(F.concat(seen["done"], escaped(seen["open"]), F.lit("<|"), kind, F.lit("|>")))
        return F.struct(done.alias("done"), F.when(kind.isNull(), F.concat(seen["open"], F.coalesce(said, nothing))).otherwise(nothing).alias("open"))

    return F.aggregate(parts, F.struct(nothing.alias("done"), nothing.alias("open")), one, lambda seen: F.concat(seen["done"], escaped(seen["open"])))


def text_part(text: Column) -> Column:
    """A turn's content that is only text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).alias("units"))).cast(PARTS)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``segments``, ``attachments`` and ``attachment_tokens``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (or ``text`` instead). The segments are the
    formatted text in order, each with ``loss`` telling whether the model is trained on it: the content of
    ``trained_role``, without markers. Attachments keep the order of their placeholders. Turns are sorted
    by ``turn``, ties by role and content. NULL roles, texts and part lists are empty, NULL ``conv_id``
    forms one conversation, and a part of unknown type leaves nothing.
    """
    parts = F.col("parts") if "parts" in turns.columns else text_part(F.col("text"))
    parts = F.coalesce(parts.cast(PARTS), F.array().cast(PARTS))
    nothing = F.lit("")
    units = F.create_map(*(F.lit(x) for kind in TOKENS_PER_UNIT.items() for x in kind))
    attachments = F.transform(F.filter(parts, lambda p: _kind(p).isNotNull()), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"), (F.greatest(F.coalesce(p["units"], F.lit(1)), F.lit(1)) * units[p["type"]]).alias("tokens")))
    rows = turns.select("conv_id", F.struct("turn", escaped(F.coalesce("role", nothing)).alias("role"), _visit(parts).alias("content"), attachments.alias("attachments")).alias("row"))
    joined = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("rows", lambda r: F.array(
        segment(F.concat(F.lit(TURN), r["role"], F.lit(BODY)), F.lit(False)),
        segment(r["content"], r["role"] == trained_role), segment(F.lit(END), F.lit(False)))))
    found = F.flatten(F.transform("rows", lambda r: r["attachments"]))
    return joined.select("conv_id", segments.alias("segments"), found.alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda total, x: total + x["tokens"]))


def formatted_text(segments: Column) -> Column:
    """The whole text that segments make up."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parsed_turns(formatted: Column) -> Column:
    """``role`` and ``text`` of every turn, read back from a formatted text."""
    def turn(x: Column) -> Column:
        body = F.split(x, r"<\|body\|>")
        return F.struct(unescaped(body[0]).alias("role"), unescaped(F.split(body[1], r"<\|end\|>")[0]).alias("text"))

    return F.transform(F.slice(F.split(formatted, r"<\|turn\|>"), 2, F.size(F.split(formatted, r"<\|turn\|>"))), turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read the output of ``format_conversations`` back and sum it up per conversation.

    ``turns_sha256`` covers role, line end, text and line end of each turn; ``loss_chars`` and
    ``loss_sha256`` cover the texts under the loss mask, joined without anything between.
    """
    whole = formatted.select("conv_id", formatted_text(F.col("segments")).alias("formatted"),
                             F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("trained"))
    turns = whole.withColumn("turns", parsed_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"))
