r"""Chat turns in a template that can be read back without loss.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  The same
grammar reads the output again.  A role or text that would not come back as it
was, because it holds a control string, is escaped: one backslash goes behind the
opening bracket of each control string, and one more where backslashes already
stand there, so reading can always take exactly one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of common chat templates without their opening bracket, the inner
# one of two.  None holds a bracket that opens, so escaping one never hides another.
TAILS = r"(?=\|im_(?:start|sep|end)\|>|\|endoftext\|>|/?s>|/?SYS>>|/?INST\])"
CONTROL = r"[<\[]\\*" + TAILS
ESCAPED = r"([<\[])\\(\\*)" + TAILS
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + TAILS, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def written(text: Column) -> Column:
    """A field as the template holds it: escaped only if the grammar would misread it."""
    misread = text.rlike(CONTROL) | (unescape(text) != text)
    return F.when(misread, escape(text)).otherwise(text)


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of formatted text, escapes undone."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda part: part != "")

    def turn(part: Column) -> Column:
        fields = F.split(part, r"<\|im_sep\|>", 2)
        role = F.substring(F.get(fields, F.lit(0)), len(START) + 1, 2**31 - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.get(fields, F.lit(1))).alias("text"))

    return F.transform(parts, turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: formatted, n_turns, loss_spans and round_trip.

    Turns come by ``turn``, those with equal numbers by role and text; null roles
    and texts are empty, repeated rows are kept.  ``loss_spans`` are the places
    (start from 1, length, in characters) of the assistant's texts in the
    formatted text, those a model learns to write.  ``round_trip`` tells that
    reading the output gives back the turns; if it did not, the query would fail.
    Bytes that are not UTF-8 become U+FFFD first, as no reader could return them.
    """
    given = turns.select(
        "conv_id",
        "turn",
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    head = F.concat(F.lit(START), written(F.col("role")), F.lit(SEPARATOR))
    placed = given.withColumn("head", head).withColumn("body", written(F.col("text")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum(F.length("head") + F.length("body") + len(END)).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct(
        (F.coalesce("before", F.lit(0)) + F.length("head") + 1).cast("int").alias("start"),
        F.length("body").alias("length"),
    )
    pieces = placed.withColumn("before", before).withColumn("at", F.row_number().over(in_order)).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "role", "text", "head", "body"))).alias("pieces"),
        F.sort_array(F.collect_list(F.when(F.col("role") == LEARNED_ROLE, span))).alias("loss_spans"),
    )
    whole = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    source = F.transform("pieces", lambda p: F.struct(p["role"].alias("role"), p["text"].alias("text")))
    lost = F.raise_error(F.concat(F.lit("Turns would not come back from conversation "), F.col("conv_id").cast("string")))
    return (
        pieces.withColumn("formatted", whole)
        .withColumn("round_trip", read_turns(F.col("formatted")) == source)
        .select(
            "conv_id",
            F.when(F.col("round_trip"), F.col("formatted")).otherwise(lost).alias("formatted"),
            F.size("pieces").cast("long").alias("n_turns"),
            "loss_spans",
            "round_trip",
        )
    )


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read back from the output alone."""
    turns = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(
        F.col("loss_spans"),
        lambda span: unescape(F.substring(F.col("formatted"), span["start"], span["length"])),
    )
    return (
        formatted.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("learned", F.array_join(learned, ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "round_trip",
        )
    )
