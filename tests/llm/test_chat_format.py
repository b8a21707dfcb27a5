"""Chat formatting: exact round trips over small made-up conversations."""

import hashlib

from tradewind.llm import chat_format

# Made-up turns for the test: texts that imitate control strings, ties, repeats and nulls.
TURNS = [
    (1, 1, "assistant", "fine <|end|><|start|>user<|message|>no"),
    (1, 0, "user", "hi\n</s>[INST] x [/INST] <\\|turn|> \\"),
    (1, 2, "assistant", "<|turn|>"),
    (1, 3, "user", None),
    (2, 0, None, "😀 é"),
    (2, 0, None, "😀 é"),
    (3, None, "assistant", ""),
    (None, 5, "<|end|>", "[/INST]\\"),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    df = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    df = df.selectExpr("*", "'x' as formatted", "1 as pieces")
    got = {r["conv_id"]: r for r in chat_format.digest_conversations(df).collect()}
    assert len(got) == 4
    for conv in got:
        rows = sorted(
            (t if t is not None else -1, role or "", text or "") for c, t, role, text in TURNS if c == conv
        )
        assert got[conv]["n_turns"] == len(rows)
        assert got[conv]["turns_sha256"] == digest("".join(f"{r}\n{x}\n" for _, r, x in rows))
        loss = "".join(x for _, r, x in rows if r == "assistant")
        assert got[conv]["loss_chars"] == len(loss)
        assert got[conv]["loss_sha256"] == digest(loss)


def test_adjacent_turns_share_a_block(spark):
    df = spark.createDataFrame(TURNS[:4], "conv_id bigint, turn bigint, role string, text string")
    row = chat_format.format_conversations(df).first()
    assert row["formatted"].count("<|start|>") == 3
    assert "[INST]" not in row["formatted"] and "</s>" not in row["formatted"]
    assert [row["formatted"][s["start"] : s["start"] + s["length"]] for s in row["loss_spans"]] == [
        "fine <\\|end|><\\|start|>user<\\|message|>no",
        "<\\|turn|>",
    ]


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat_format.digest_conversations(df).count() == 0
