import hashlib

from pyspark.sql import functions as F

from riskloom.llm.chat_format import PART_TYPE, conversation_digests, format_conversations, read_turns

# Chat turns made up for the test, full of control strings and odd values.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<|end|> <\\|turn|> <\\\\|text|>\n<s>é😀"),
    (1, 3, "assistant", "a\\<|b|>"), (2, 1, "assistant", None), (2, 0, "user", ""), (3, None, None, "no role"), (3, 5, "<|end|>", "x [INST"),
    (None, 0, "user", "no id"),
]


def test_round_trip_and_mask(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("t", F.lit("mine"))
    formatted = format_conversations(turns).select("*", read_turns(F.col("formatted")).alias("turns")).collect()
    digests = {r["conv_id"]: r for r in conversation_digests(turns).collect()}
    assert {r["conv_id"] for r in formatted} == {1, 2, 3, None}
    for r in formatted:
        own = sorted((t for t in TURNS if t[0] == r["conv_id"]), key=lambda t: (t[1] is not None, t[1]))
        assert [(t["role"], t["text"]) for t in r["turns"]] == [(t[2] or "", t[3] or "") for t in own]
        spoken = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        d = digests[r["conv_id"]]
        assert (d["n_turns"], d["loss_chars"], d["formatted_chars"]) == (len(own), len(loss), len(r["formatted"]))
        assert d["turns_sha256"] == hashlib.sha256(spoken.encode()).hexdigest()
        assert d["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        assert len(r["loss_spans"]) == sum(t[2] == "assistant" for t in own)
    assert conversation_digests(turns.limit(0)).count() == 0


def test_attachments(spark):
    parts = [("text", "See <|image:1|>", None, None, None, None, None), ("image", None, "a.png", 56, 57, None, None),
             ("audio", None, "b.wav", None, None, 2.5, None), (None, "and", None, None, None, None, None), None,
             ("document", None, "c.pdf", None, None, None, 3), ("image", None, None, None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                  f"conv_id long, turn long, role string, parts array<{PART_TYPE}>")
    row = format_conversations(turns, F.col("parts")).first()
    assert "See <\\|image:1|><|image:1|><|audio:2|>and<|document:3|><|image:4|>" in row["formatted"]
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 6), ("audio", "b.wav", 63), ("document", "c.pdf", 3072),
                                                      ("image", None, 1)]
    assert row["attachment_tokens"] == 6 + 63 + 3072 + 1


def test_a_very_long_conversation(spark):
    # Made-up turns: 100,000 in one conversation.
    turns = spark.range(100_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(
        F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.lit("<s>"), "id").alias("text"))
    row = conversation_digests(turns).first()
    loss = "".join(f"<s>{k}" for k in range(1, 100_000, 2))
    assert row["n_turns"] == 100_000 and row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
