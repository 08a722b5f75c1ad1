"""Chat formatting: one training example per assistant turn, with only that reply trainable.

Each conversation is written in turn order as marked text.  Prefix-target
expansion makes an example of every assistant turn: the turns before it are
context, and the loss covers its text alone, so each reply is learnt once.

A turn is written ``<s>[INST]role[/INST]text</s>``.  A control string inside a
role or text gets a backslash after its first character (``<\\/s>``), and one
that has backslashes there already gets one more; removing one restores the
text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, ROLE_OPEN, ROLE_CLOSE, CLOSE = "<s>", "[INST]", "[/INST]", "</s>"
CONTROL_PLAIN = r"([<\[])(\\*)(/?s>|/?INST\])"
CONTROL_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Text without control strings, from which ``unescape`` restores the original."""
    return F.regexp_replace(text, CONTROL_PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The original of an escaped text."""
    return F.regexp_replace(text, CONTROL_ESCAPED, r"$1$2$3")


def chat_examples(turns: DataFrame) -> DataFrame:
    """Training examples of every conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  Rows of a
    conversation are taken by turn, then role, then text; repeated rows are
    turns of their own; a null role or text is empty.  Returns ``conv_id``,
    ``example`` (the place of its last turn, from 1), ``text``, and the part
    the loss covers: ``loss_start`` and ``loss_chars`` in characters of
    ``text``.  A conversation that ends without a reply gets one more example
    of all its turns with ``loss_chars`` 0, so that no turn is lost.

    An example holds all turns before its reply, so the output of one
    conversation grows with the square of its turns; this is what the
    expansion asks for, and examples leave their task one by one.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(OPEN + ROLE_OPEN), escape(role), F.lit(ROLE_CLOSE))
    body = escape(F.coalesce("text", F.lit("")))
    marked = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.concat(head, body, F.lit(CLOSE)).alias("marked"), F.length(body).alias("chars")).alias("t"))
    whole = marked.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda at: (
        (F.element_at("turns", at)["role"] == "assistant") | (at == F.size("turns"))))
    example = whole.select("conv_id", "turns", F.explode(ends).alias("example"))
    last = F.element_at("turns", F.col("example"))
    text = F.array_join(F.slice("turns", 1, F.col("example"))["marked"], "")
    loss = F.when(last["role"] == "assistant", last["chars"]).otherwise(0)
    return (example.select("conv_id", "example", text.alias("text"), loss.alias("loss_chars"),
                           last["chars"].alias("chars"))
            .select("conv_id", "example", "text",
                    (F.length("text") - F.col("chars") - len(CLOSE)).alias("loss_start"), "loss_chars"))


def read_turns(text: Column) -> Column:
    """Array of (role, text) read back from an example's text."""
    parts = F.filter(F.split(text, CLOSE), lambda part: part != "")
    head = len(OPEN + ROLE_OPEN)
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(F.substring(part, head + 1, 2147483647), ROLE_CLOSE, 1)).alias("role"),
        unescape(F.substring_index(part, ROLE_CLOSE, -1)).alias("text")))


def masked_text(text: Column, start: Column, chars: Column) -> Column:
    """The original text under an example's loss mask."""
    return unescape(F.substring(text, start + 1, chars))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when they are read back.

    ``turns_sha256`` is over role, line feed, text, line feed of each turn;
    ``loss_sha256`` and ``loss_chars`` are over all text under the loss masks
    in order; ``formatted_chars`` is the length of all examples together.
    """
    examples = chat_examples(turns)
    read = (examples.withColumn("masked", masked_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")))
            .groupBy("conv_id")
            .agg(F.max_by("text", "example").alias("whole"),
                 F.array_sort(F.collect_list(F.struct("example", "masked"))).alias("masked"),
                 F.sum(F.length("text")).alias("formatted_chars")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (read.select("conv_id", "formatted_chars", read_turns(F.col("whole")).alias("turns"),
                        F.array_join(F.col("masked")["masked"], "").alias("loss"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss"), 256).alias("loss_sha256"), "formatted_chars"))
