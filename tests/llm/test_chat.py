"""Exact round trips of formatted conversations. All chat turns here are made up for the test."""

import hashlib
import random

from pyspark.sql import functions as F

from cidspark.llm import chat

CONTROL = ["<|", "<\\|", "|>", "</s>", "[INST]", "[\\/INST]", "<<SYS>>", "<|end|>", "<|message|>", "\\", "<", "[", "\n", "é😀", " ", "$1"]


def test_escapes_round_trip(spark):
    random.seed(2)
    rows = [("".join(random.choices(CONTROL, k=random.randint(0, 12))),) for _ in range(2000)]
    df = spark.createDataFrame(rows, "t string").withColumn("e", chat.escaped(F.col("t")))
    assert df.where((chat.unescaped(F.col("e")) != F.col("t")) | F.col("e").rlike(r"<\||</?s>|\[/?INST\]|<</?SYS>>")).count() == 0


def test_examples(spark):
    rows = [(1, 2, "assistant", "b<|end|>"), (1, 0, "system", "s"), (1, 1, "user", "a"), (1, 3, "user", None), (1, 4, "assistant", "")]
    got = chat.training_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("example").collect()
    first = "<|start|>system<|message|>s<|end|><|start|>user<|message|>a<|end|><|start|>assistant<|message|>b<\\|end|><|end|>"
    assert [r.text for r in got] == [first, first + "<|start|>user<|message|><|end|><|start|>assistant<|message|><|end|>"]
    assert [r.text[r.loss_start : r.loss_start + r.loss_chars] for r in got] == ["b<\\|end|>", ""]


def test_digests_of_odd_conversations(spark):
    random.seed(4)
    rows = []
    for conv in [None, -7, 0, 1, 2, 3, 4]:
        for turn in range(random.randint(1, 9)):
            rows.append((conv, turn, random.choice(["user", "assistant", "tool<|end|>", None]), random.choice([None, "", "x" * 50000, *CONTROL])))
    rows += [rows[0], rows[0], (9, None, "assistant", "only"), (10, 0, "user", "no reply")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, example string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.training_examples(df)).collect()}
    talks = {}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    assert set(got) == set(talks)
    for conv, turns in talks.items():
        turns.sort(key=lambda t: (t[0], t[1], t[2].encode(), t[3].encode()))
        loss = "".join(t[3] for t in turns if t[2] == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in turns).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(chat.training_examples(df)).collect() == []
