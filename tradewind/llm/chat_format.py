"""Chat formatting with relational expressions only.

A conversation becomes one string. Adjacent turns of one role form a block:

    <|start|>user<|message|>first text<|turn|>second text<|end|>

Control strings inside roles and texts, those of other common templates
included, get a backslash after their first character, so a text can neither
end its turn nor start another, and reading the string back gives the exact
turns. The loss mask marks the texts of the assistant, without any markup.

One conversation is one output value, so its turns meet in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, TURN, END = "<|start|>", "<|message|>", "<|turn|>", "<|end|>"
# Control strings of this template and of bracket-style templates: <|...  <s>  </s>  [INST]  [/INST]
_CONTROL_TAIL = r"(\||/?s>|/?INST\])"
_ESCAPE = r"([<\[])(\\*)" + _CONTROL_TAIL
_UNESCAPE = r"([<\[])\\(\\*)" + _CONTROL_TAIL


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1$2$3")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` for rows ``(conv_id, turn, role, text)``.

    Turns are sorted by turn number; ties go by role, then text, and a null
    turn number comes first. A null role or text is an empty one; repeated rows
    are separate turns; rows with a null ``conv_id`` form one conversation.
    ``loss_spans`` holds ``start`` (from 0) and ``length`` in characters of each
    text of ``loss_role`` in the escaped string. Other columns are ignored.
    """
    blank = F.lit("")
    sorted_turns = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")
                )
            )
        ).alias("turns")
    )

    def block(first: Column, index: Column) -> Column:
        """Texts from one change of role to the next."""
        after = F.coalesce(F.get("starts", index + 1), F.size("turns"))
        return F.struct(
            F.get("turns", first)["role"].alias("role"),
            F.transform(F.slice("turns", first + 1, after - first), lambda t: escape(t["text"])).alias("texts"),
        )

    changes = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]),
    )
    merged = sorted_turns.withColumn("starts", changes).select(
        "conv_id", F.transform("starts", block).alias("blocks")
    )

    # Every text with the markup in front of it; the end marker belongs to the next text's markup.
    def pieces(b: Column, index: Column) -> Column:
        head = F.concat(F.when(index > 0, F.lit(END)).otherwise(blank), F.lit(START), escape(b["role"]), F.lit(MESSAGE))
        return F.transform(
            b["texts"],
            lambda text, i: F.struct(
                F.when(i == 0, head).otherwise(F.lit(TURN)).alias("markup"),
                text.alias("text"),
                (b["role"] == loss_role).alias("learned"),
            ),
        )

    flat = merged.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("pieces"))
    start = F.struct(F.lit(0).alias("at"), F.expr("array_repeat(named_struct('start', 0, 'length', 0), 0)").alias("spans"))

    def advance(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["markup"])
        size = F.length(piece["text"])
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct(
            (begin + size).alias("at"),
            F.when(piece["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return flat.select(
        "conv_id",
        F.concat(
            F.array_join(F.transform("pieces", lambda p: F.concat(p["markup"], p["text"])), ""), F.lit(END)
        ).alias("formatted"),
        F.aggregate("pieces", start, advance)["spans"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``(role, text)``."""

    def turns_of(block: Column) -> Column:
        parts = F.split(block, r"<\|message\|>", 2)
        role = unescape(F.substr(parts[0], F.lit(len(START) + 1)))
        return F.transform(
            F.split(parts[1], r"<\|turn\|>", -1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text"))
        )

    blocks = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda b: b != "")
    return F.flatten(F.transform(blocks, turns_of))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was written."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), ""
    )


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what reading them back gives."""
    read = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.encode(whole, "UTF-8"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.encode(F.col("loss"), "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
