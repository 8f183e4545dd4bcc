"""Formatting of conversations for chat training.

A turn's content is a list of typed parts: text, images, audio and documents. Each part is visited in
order; text is written out with control strings escaped, every attachment becomes a numbered placeholder, and
its reference and the tokens it will expand to are recorded. Turns are marked by the template, and a
loss mask covers what the assistant wrote.

Escaping is reversible: a backslash is put after the first character of every control string, and one
more where there are some already, so no text can be mistaken for a mark of the template and every
text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.long_arrays import evaluated_once, running, with_cuts
from riskloom.sources.readers import read_table

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that chat templates and tokenizers give a meaning: <|...|> marks, sentence marks and
# instruction brackets. None has a first character inside, so escaped ones never overlap.
CONTROL = r"(<)(\\*)(\||/?s>)|(\[)(\\*)(/?INST\])"
PART_TYPE = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
PATCH = 28  # pixels on each side of the square that becomes one image token
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1$4$2$5\\$3$6")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL.replace(r"(\\*)", r"(\\*)\\"), r"$1$4$2$5$3$6")


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment's placeholder stands for; unknown sizes count as one unit, text as none."""
    def unit(c: str) -> Column:
        return F.greatest(F.coalesce(part[c], F.lit(1)), F.lit(1))

    return F.when(part["kind"] == "image", F.ceil(unit("width") / PATCH) * F.ceil(unit("height") / PATCH)).when(
        part["kind"] == "audio", F.ceil(unit("seconds") * AUDIO_TOKENS_PER_SECOND)).when(
        part["kind"] == "document", unit("pages") * DOCUMENT_TOKENS_PER_PAGE).otherwise(0).cast("long")


def flatten_parts(parts: Column) -> Column:
    """Struct of ``content`` and ``attachments`` (kind, uri, tokens, in order of their placeholders).

    Text parts are escaped; other parts become ``<|kind:number|>``, numbered from 1 within the turn.
    Parts of an unknown or null kind are text; null parts and null texts are empty.
    """
    attached = ("image", "audio", "document")

    def visit(number: Column, part: Column) -> tuple[Column, Column]:
        is_attached = F.coalesce(part["kind"].isin(*attached), F.lit(False))
        mark = F.concat(F.lit("<|"), part["kind"], F.lit(":"), (number + 1).cast("string"), F.lit("|>"))
        reference = F.struct(part["kind"].alias("kind"), part["uri"].alias("uri"), expanded_tokens(part).alias("tokens"))
        return number + is_attached.cast("int"), F.struct(
            F.when(is_attached, mark).otherwise(F.coalesce(escape(part["text"]), F.lit(""))).alias("content"),
            F.when(is_attached, reference).alias("attachment"))

    visited = running(F.coalesce(parts, F.array().cast(f"array<{PART_TYPE}>")), F.lit(0), visit,
                      "struct<content:string,attachment:struct<kind:string,uri:string,tokens:bigint>>")
    return evaluated_once(visited, lambda v: F.struct(
        F.array_join(v["content"], "").alias("content"), F.array_compact(v["attachment"]).alias("attachments")))


def text_part(text: Column) -> Column:
    """A turn's content that is nothing but text, as a list of parts."""
    absent = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"),
                            *[F.lit(None).cast(t).alias(c) for c, t in absent.items()]))


def format_conversations(turns: DataFrame, parts: Column | None = None) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, text): conv_id, ``formatted``,
    ``loss_spans`` (start and end of what the assistant wrote, in code points), ``attachments`` and
    ``attachment_tokens``.

    ``parts`` is the content as an array of typed parts, by default the column ``text``. Turns are
    ordered by ``turn``, nulls first, and equal ones by role and content. A null role is written as an
    empty one. Turns are formatted row by row; only finished strings are gathered by conversation.
    """
    flat = flatten_parts(parts if parts is not None else text_part(F.col("text")))
    written = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), flat.alias("f"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    rows = written.select("conv_id", F.struct("turn", "role", F.col("f.content").alias("content"), head.alias("head"),
                                              F.col("f.attachments").alias("attachments")).alias("t"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    texts = F.transform("t", lambda t: F.concat(t["head"], t["content"], F.lit(END)))

    def mask(at: Column, t: Column) -> tuple[Column, Column]:
        start = at + F.length(t["head"])
        end = start + F.length(t["content"])
        return end + len(END), F.when(t["role"] == "assistant", F.struct(start.alias("start"), end.alias("end")))

    spans = F.array_compact(running(F.col("t"), F.lit(0).cast("bigint"), mask, "struct<start:bigint,end:bigint>"))
    attachments = F.flatten(F.transform("t", lambda t: t["attachments"]))
    return gathered.select(
        "conv_id", F.array_join(texts, "").alias("formatted"), spans.alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation, read back as an array of (role, text)."""
    def turn(marked: Column) -> Column:
        head = F.instr(marked, TEXT) - 1
        start = head + len(TEXT)
        return F.struct(unescape(F.substring(marked, F.lit(1), head)).alias("role"),
                        unescape(F.substring(marked, start + 1, F.length(marked) - start - len(END))).alias("text"))

    marked = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(marked, F.lit(2), F.size(marked) - 1), turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Everything under the loss mask, unescaped and joined in order."""
    return with_cuts(formatted, lambda cut: F.array_join(
        F.transform(loss_spans, lambda s: unescape(cut(s["start"], s["end"]))), ""))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: conv_id, n_turns, a digest of all roles and texts, length
    and digest of the text under the loss mask, formatted_chars and attachment_tokens."""
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"), "attachment_tokens")
    line = F.lit("\n")
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars", "attachment_tokens")


def format_conversations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations formatted for training, with their loss masks."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
