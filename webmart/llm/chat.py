"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
the context, and only that reply is trainable. A turn is written as

    <|turn|>role, line break, text, <|end|>, line break

Control strings inside texts (those of this template and other common ones)
are escaped, so a text can never open or close a turn, and unescaping gives
the text back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
# A backslash before one of these letters would look like an escape, so it is written as \s.
ESCAPES = r"\\(?=[slbn])"
ANGLE_CONTROLS = r"<(?=\||/?s>|</?SYS>>)"
BRACKET_CONTROLS = r"\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Replace the first character of every control string by a backslash and a letter."""
    text = F.regexp_replace(text, ESCAPES, r"\\s")
    text = F.regexp_replace(text, ANGLE_CONTROLS, r"\\l")
    return F.regexp_replace(text, BRACKET_CONTROLS, r"\\b")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    for written, meant in ((r"\l", "<"), (r"\b", "["), (r"\n", "\n"), (r"\s", "\\")):
        text = F.replace(text, F.lit(written), F.lit(meant))
    return text


def expand_replies(conversations: DataFrame) -> DataFrame:
    """One training example for each assistant turn of (conv_id, turn, role, text).

    Returns conv_id, turns (number of turns in the example), text, and
    loss_start and loss_length: the characters, counted from 1, that a model is
    trained on. They cover exactly the reply of the last turn. Turns after the
    last reply give one more row without trainable characters, so no turn is
    lost; writers of training files take the rows with a reply
    (``has_reply``). An example repeats its context, so the output of one
    conversation grows with turns times replies.

    Rows are ordered by turn (NULL first), then role and text; repeated rows
    stay. A NULL role or text counts as empty, and rows without a conv_id form
    one conversation. Other columns are ignored. An empty table gives none.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said"))
    head = lambda t: F.concat(F.lit(TURN), F.replace(escape(t["role"]), F.lit("\n"), F.lit(r"\n")), F.lit("\n"))
    parts = F.transform("said", lambda t: F.struct(head(t).alias("head"), escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("reply")))
    whole = whole.select("conv_id", parts.alias("parts"))
    wanted = F.filter(F.sequence(F.lit(1), F.size("parts")), lambda i: F.element_at("parts", i)["reply"] | (i == F.size("parts")))
    examples = whole.select("conv_id", "parts", F.explode(wanted).alias("turns"))
    context = F.transform(F.slice("parts", F.lit(1), F.col("turns") - 1), lambda p: F.concat(p["head"], p["text"], F.lit(END)))
    examples = examples.select("conv_id", "turns", F.array_join(context, "").alias("context"), F.element_at("parts", F.col("turns")).alias("last"))
    return examples.select(
        "conv_id", "turns",
        F.concat("context", "last.head", "last.text", F.lit(END)).alias("text"),
        (F.length("context") + F.length("last.head") + 1).alias("loss_start"),
        F.when(F.col("last.reply"), F.length("last.text")).otherwise(0).alias("loss_length"),
        F.col("last.reply").alias("has_reply"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Digests of what the examples of each conversation hold, read from their text.

    n_turns and turns_sha256 come from the longest example, split at the marks
    and unescaped; loss_chars and loss_sha256 from the trainable characters of
    all examples in order; formatted_chars is the length of all examples.
    """
    reply = F.when(F.col("has_reply"), unescape(F.substring("text", F.col("loss_start"), F.col("loss_length"))))
    grouped = examples.groupBy("conv_id").agg(
        F.max_by("text", "turns").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("has_reply"), F.struct("turns", reply.alias("reply"))))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    marked = F.split("text", F.lit(r"\Q" + END + r"\E"))
    turns = F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), lambda t: unescape(F.substr(t, F.lit(len(TURN) + 1))))
    loss = F.array_join(F.col("replies.reply"), "")
    return grouped.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.concat(F.array_join(turns, "\n"), F.lit("\n")), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
