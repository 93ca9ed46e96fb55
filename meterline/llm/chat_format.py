"""Conversations for chat training, from trees of replies.

Messages point to the message they answer.  Self-joins that double their reach
each time add up the scores from every message to the root and then list the
messages on the best branches only, so a long thread needs few joins.  Each chosen
branch becomes one text whose template marks the turns; strings in a message that
would read as marks of this or another common template are escaped and can be
restored exactly.  The parts to learn from, the assistant's texts, come as spans.

Odd rows: a null text is empty, a null role is an empty role, a null score is 0.  A
message whose parent is missing starts a branch of its own.  Of rows that repeat a
message id in a tree one stays.  Messages without a tree, such as turns with a null
conversation id, are left out, because nothing says which belong together.  Messages that answer each other in a circle raise
an error.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.common import stored

START, END = "<|im_start|>", "<|im_end|>"
#: What follows the first character of a control string in common chat templates.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """One more backslash after the first character of anything like a control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def as_chains(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
              text: str = "text") -> DataFrame:
    """Plain conversations as trees without branches: every turn answers the one before.

    Rows of the same turn follow each other by role and text."""
    order = Window.partitionBy(conversation).orderBy(turn, role, text)
    return turns.select(F.col(conversation).alias("tree"), F.row_number().over(order).cast("long").alias("id"),
                        F.col(role).alias("role"), F.col(text).alias("text")).select(
        "tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame, top: int = 1) -> DataFrame:
    """The messages on the ``top`` branches of each tree by total score.

    ``messages``: tree, id, parent, score.  Returns tree, leaf, id and ``above``,
    the number of messages between the leaf and this one."""
    nodes = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).alias("total"))
    known = nodes.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    nodes = stored(nodes.join(known, ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"), "total"), "replies")
    steps, count = [nodes], nodes.count()
    while not (last := steps[-1]).where("up IS NOT NULL").isEmpty():
        if 2 ** (len(steps) - 1) > count:
            raise ValueError("messages answer each other in a circle")
        further = last.select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"))
        # messages that have reached their root are done; only the others go on
        higher = last.where("up IS NOT NULL").join(further, ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"))
        steps.append(stored(higher.union(last.where("up IS NULL")), "replies"))
    answered = nodes.where("up IS NOT NULL").select("tree", F.col("up").alias("id")).distinct()
    leaves = steps[-1].join(answered, ["tree", "id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "id"))
    path = leaves.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("above"))
    for k in reversed(range(len(steps) - 1)):
        path = stored(path, "branches")  # it is read twice below
        jump = steps[k].where("up IS NOT NULL").select("tree", "id", "up")
        path = path.union(path.join(jump, ["tree", "id"]).select("tree", "leaf", F.col("up").alias("id"), F.col("above") + 2 ** k))
    return path


def format_chats(messages: DataFrame, top: int = 1, learn: str = "assistant") -> DataFrame:
    """One row per chosen branch: tree, leaf, ``formatted`` and ``learned``, the
    (start, length) of each text of the role ``learn`` in it.

    ``messages``: tree, id, parent, role, text, score."""
    first = F.min(F.struct("parent", "role", "text", "score")).alias("first")
    messages = messages.groupBy("tree", "id").agg(first).select("tree", "id", "first.*").where("tree IS NOT NULL AND id IS NOT NULL")
    path = best_branches(messages, top)
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = path.join(messages, ["tree", "id"]).select(
        "tree", "leaf", "above", "role", head.alias("head"), escaped(F.coalesce("text", F.lit(""))).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(END + "\n")))
    before = F.sum(F.length("turn")).over(Window.partitionBy("tree", "leaf").orderBy(F.desc("above"))) - F.length("turn")
    span = F.when(F.col("role") == learn, F.struct((before + F.length("head")).alias("start"), F.length("body").alias("length")))
    rows = turns.select("tree", "leaf", F.struct((-F.col("above")).alias("at"), "turn", span.alias("span")).alias("row"))
    grouped = rows.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return grouped.select("tree", "leaf", F.array_join("rows.turn", "").alias("formatted"),
                          F.filter("rows.span", lambda s: s.isNotNull()).alias("learned"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        F.url_decode(F.substring(F.substring_index(t, "\n", 1), len(START) + 1, 2 ** 31 - 1)).alias("role"),
        unescaped(F.substr(t, F.instr(t, "\n") + 1)).alias("text")))


def learned_text(formatted: Column, learned: Column) -> Column:
    """The texts under the spans, restored and joined without anything between."""
    return F.array_join(F.transform(learned, lambda s: unescaped(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")
