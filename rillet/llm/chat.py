"""Chat conversations as training examples, one for every assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """``text`` without ``<|``, the start of every control string.

    A bar that follows ``<`` and any number of backslashes gets one backslash more before it;
    :func:`unescape` takes exactly one away, which restores every text.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role must also fit on the line of its turn: a line feed is written as escape character and 1."""
    return escape(F.replace(F.replace(role, F.lit("\x1b"), F.lit("\x1b0")), F.lit("\n"), F.lit("\x1b1")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\x1b1"), F.lit("\n")), F.lit("\x1b0"), F.lit("\x1b"))


def format_examples(conversations: DataFrame) -> DataFrame:
    """One example for every assistant turn: all turns before it as context, only the reply trainable.

    ``conversations`` has ``conv_id, turn, role, text``. Returns ``conv_id, example`` (from 1),
    ``text, loss_start, loss_chars``: the loss mask covers ``loss_chars`` code points after
    ``loss_start``, which is the reply's escaped text. Turns after the last reply make one more
    example without loss, so that no turn is lost. A turn is written as start mark, role, line
    feed, text and end mark.

    Rows are ordered by turn, then role and text; repeated rows are turns of their own. Null roles
    and texts are empty. The output repeats each context, so it grows with the square of the
    number of turns of one conversation; a conversation must fit in a task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", "turns", F.transform("turns", lambda t: F.concat(
            F.lit(START), escape_role(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(END))).alias("written"))
    targets = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (
        F.get("turns", i - 1)["role"] == "assistant") | (i == F.size("turns")))
    examples = talks.select("conv_id", "turns", "written", F.posexplode(targets).alias("example", "last"))
    reply = F.get("turns", F.col("last") - 1)
    return examples.select(
        "conv_id", (F.col("example") + 1).alias("example"),
        F.array_join(F.slice("written", F.lit(1), F.col("last")), "").alias("text"),
        F.when(reply["role"] == "assistant", F.length(escape(reply["text"]))).otherwise(0).alias("loss_chars")).select(
        "conv_id", "example", "text", (F.length("text") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars")


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, parsed from their texts and loss masks.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line feed of every
    turn), ``loss_chars, loss_sha256`` (of all text under the loss masks, in order) and
    ``formatted_chars``, the length of all examples.
    """
    turns = F.transform(F.filter(F.split("text", r"<\|im_end\|>\n"), lambda t: t != ""),
                        lambda t: F.substr(t, F.lit(len(START) + 1)))
    plain = F.transform(turns, lambda t: F.concat(
        unescape_role(F.substring_index(t, "\n", 1)), F.lit("\n"),
        unescape(F.substr(t, F.instr(t, "\n") + 1)), F.lit("\n")))
    loss = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))
    parsed = examples.select("conv_id", "example", F.size(turns).alias("n"), F.sha2(F.array_join(plain, ""), 256).alias("sha"),
                             loss.alias("loss"), F.length("text").alias("chars"))
    whole = parsed.groupBy("conv_id").agg(
        F.max("n").cast("long").alias("n_turns"), F.max_by("sha", "n").alias("turns_sha256"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
