"""Chat formatting: one training example per assistant turn.

Each example is the conversation up to and including one assistant turn, and
only that turn's text is trainable.  The template is

    <|start|>role<|message|>text<|end|>

for each turn.  Strings in a role or text that a tokenizer could take for
control tokens get a backslash after their first character, and
:func:`unescaped` takes it out again, so every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
# Control strings of this and other common chat templates: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
OPENING, REST = r"([<\[])", r"(\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash inside each control string."""
    return F.regexp_replace(text, OPENING + r"(\\*)" + REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, OPENING + r"\\(\\*)" + REST, "$1$2$3")


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn, with all earlier turns as its context.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are taken in order of ``turn`` (NULL first; ties by role, then
    text), repeated rows are turns of their own, NULL roles and texts are empty,
    and rows without ``conv_id`` form one conversation.

    Returns ``conv_id``, ``example`` (from 1), ``n_examples``, ``text``, and
    ``loss_start`` and ``loss_chars``: the trainable characters of ``text``.  Turns
    after the last assistant turn come as a last example with nothing to train
    on, so no turn is lost.  The turns of a conversation meet in one row, as they
    do in its longest example; examples are cut from it one at a time.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    talks = talks.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(F.lit(START), escaped(t["role"]), F.lit(MESSAGE), escaped(t["text"]), F.lit(END))).alias("formatted"),
        F.transform("turns", lambda t: F.when(t["role"] == "assistant", F.length(escaped(t["text"]))).otherwise(-1)).alias("reply_chars"),
    )
    replies = F.filter(F.sequence(F.lit(1), F.size("formatted")), lambda k: (F.element_at("reply_chars", k) >= 0) | (k == F.size("formatted")))
    cut = talks.withColumn("replies", replies).select(
        "conv_id", "formatted", "reply_chars", F.size("replies").alias("n_examples"), F.posexplode("replies").alias("k", "upto")
    )
    chars = F.greatest(F.element_at("reply_chars", F.col("upto")), F.lit(0))
    examples = cut.select(
        "conv_id",
        (F.col("k") + 1).alias("example"),
        "n_examples",
        F.array_join(F.slice("formatted", F.lit(1), F.col("upto")), "").alias("text"),
        chars.alias("loss_chars"),
    )
    start = F.length("text") - len(END) - F.col("loss_chars")
    return examples.select("conv_id", "example", "n_examples", "text", start.alias("loss_start"), "loss_chars")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    parts = F.split(text, F.lit(r"<\|end\|>"), -1)
    turns = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda t: F.split(F.substr(t, F.lit(len(START) + 1)), F.lit(r"<\|message\|>"), 2))
    return F.transform(turns, lambda t: F.struct(unescaped(t[0]).alias("role"), unescaped(t[1]).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    ``turns_sha256`` is over role, newline, text, newline of every turn,
    ``loss_sha256`` over the trainable texts one after the other;
    ``formatted_chars`` counts the characters of all examples.
    """
    whole = F.when(F.col("example") == F.col("n_examples"), read_turns(F.col("text")))
    reply = unescaped(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))
    read = examples.select("conv_id", "example", F.length("text").cast("long").alias("chars"), whole.alias("turns"), reply.alias("reply"))
    talks = read.groupBy("conv_id").agg(
        F.first("turns", ignorenulls=True).alias("turns"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda e: e["reply"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return talks.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
