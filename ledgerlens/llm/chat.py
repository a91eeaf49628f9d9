"""Chat training examples by prefix-target expansion: one example for each
assistant turn, with all turns before it as context and only that reply trainable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# What follows the first character of a control string, in this template and in those of common tokenizers.
_CONTROL = r"(?=\|im_(?:start|end)\|>|\|endoftext\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of each control string, or one more where there are some."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def expand_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per example: ``conv_id``, ``target`` (place of the trainable turn,
    from 0), ``text`` (the formatted turns up to and including the target), and
    ``loss_start`` and ``loss_chars``, the characters of ``text`` to train on.

    A conversation that doesn't end with a reply gives one more row, with all its
    turns and nothing trainable, so that the output holds every turn. Null texts
    and roles count as empty. Repeated turns are kept, in the order of role and
    text. Rows without a conversation id form one conversation. An empty table gives
    an empty result. One conversation must fit in one row, as its longest example does.
    """
    row = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(conversation).alias("conv_id")).agg(F.array_sort(F.collect_list(row)).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(START), F.url_encode(t.role), F.lit("\n")))
    whole = whole.select("conv_id", "turns", heads.alias("heads"), F.transform("turns", lambda t: escape(t.text)).alias("bodies"))
    formatted = F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b, F.lit(END + "\n")))
    n = F.size("turns")
    replies = F.filter(F.sequence(F.lit(0), n - 1), lambda k: (F.get("turns", k).role == "assistant") | (k == n - 1))
    each = whole.select("conv_id", "turns", "heads", "bodies", formatted.alias("formatted"), F.explode(replies).alias("target"))
    head, body = F.get("heads", F.col("target")), F.get("bodies", F.col("target"))
    context = F.concat(F.array_join(F.slice("formatted", F.lit(1), F.col("target")), ""), head)
    trained = F.get("turns", F.col("target")).role == "assistant"
    each = each.select("conv_id", "target", context.alias("context"), body.alias("body"), trained.alias("trained"))
    return each.select(
        "conv_id", "target", F.concat("context", "body", F.lit(END + "\n")).alias("text"), F.length("context").alias("loss_start"), F.when(F.col("trained"), F.length("body")).otherwise(0).alias("loss_chars")
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted example as an array of (role, text)."""
    parts = F.split(text, r"\Q" + END + r"\E\n")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    role = lambda t: F.substring_index(t, "\n", 1)
    return F.transform(
        turns, lambda t: F.struct(F.url_decode(F.substring(role(t), len(START) + 1, 1 << 30)).alias("role"), unescape(F.substr(t, F.length(role(t)) + 2)).alias("text"))
    )


def trained_text(text: Column, start: Column, chars: Column) -> Column:
    """The text under an example's loss mask, as it was before formatting."""
    return unescape(F.substr(text, start + 1, chars))
