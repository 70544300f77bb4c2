"""Chat formatting of reply trees: choose branches, write each as one conversation.

Messages point to the message they answer. Iterative self-joins double the
distance every message can look up its tree, so the root, depth and summed
score of all messages are known after as many joins as the depth has binary
digits. Branches (leaves) are ranked per tree by score, and the same jumps,
taken from the longest to the shortest, list the messages of each chosen path
exactly once. Paths are then written with a chat template that marks turns and
escapes control strings in their texts reversibly.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostra.llm.blocks import by_slices
from rostra.sources.storage import materialize, work_dir

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
# Characters that a role name may not hold as they are.
ROLE_ESCAPES = {"%": "%25", "\n": "%0A", "|": "%7C"}


def escape(text: str) -> str:
    """Put a backslash into every ``<|`` (and one more into ``<\\|``, and so on)."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def write_chat(turns: list[dict]) -> tuple[str, list[list[int]]]:
    """Formatted conversation and the [start, end) spans that a loss counts.

    Turns have ``role`` and ``text``; null is empty. The loss covers the texts
    of the assistant.
    """
    parts, spans, at = [], [], 0
    for turn in turns:
        role = turn["role"] or ""
        head = START + "".join(ROLE_ESCAPES.get(c, c) for c in role) + "\n"
        text = escape(turn["text"] or "")
        if role == "assistant":
            spans.append([at + len(head), at + len(head) + len(text)])
        parts += [head, text, END, "\n"]
        at += len(head) + len(text) + len(END) + 1
    return "".join(parts), spans


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    turns = []
    for role, text in TURN.findall(formatted):
        for char, code in reversed(ROLE_ESCAPES.items()):
            role = role.replace(code, char)
        turns.append((role, unescape(text)))
    return turns


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages of the best ``branches`` paths of each tree.

    ``messages`` has ``tree``, ``id``, ``parent``, ``score``, ``role`` and
    ``text``. Returns ``tree``, ``leaf``, ``rank`` (1 is best), ``depth`` (1 is
    the root), ``role`` and ``text``. A branch's score is the sum over its
    messages, null counting as zero; ties go to the smaller leaf id. A parent
    that is null or missing makes a root. Of rows with the same tree and id the
    smallest is kept. Messages that answer each other in a circle hang on no
    root and are left out, as are those without a tree or id.
    """
    spark = messages.sparkSession
    folder = work_dir(spark, "reply-trees")
    row = F.struct("parent", F.coalesce("score", F.lit(0.0)).alias("score"), "role", "text")
    nodes = materialize(
        spark,
        messages.where("tree is not null and id is not null")
        .groupBy("tree", "id")
        .agg(F.min(row).alias("m"))
        .select("tree", "id", "m.*"),
        f"{folder}/nodes",
    )
    known = nodes.select("tree", F.col("id").alias("up"))
    jump = materialize(
        spark,
        nodes.select("tree", "id", F.col("parent").alias("up"), "score")
        .join(known.withColumn("found", F.lit(True)), ["tree", "up"], "left")
        .select("tree", "id", F.when(F.col("found"), F.col("up")).alias("up"), F.col("score").alias("total"), F.lit(1).alias("depth")),
        f"{folder}/jump-0",
    )
    jumps, climbing = [jump], jump.where("up is not null").count()
    # A circle never reaches a root; no path is longer than the number of messages.
    while climbing and 1 << (len(jumps) - 1) <= nodes.count():
        above = jump.select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("depth").alias("higher"))
        jump = materialize(
            spark,
            jump.join(above, ["tree", "up"], "left").select(
                "tree", "id", F.col("next").alias("up"),
                (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                (F.col("depth") + F.coalesce("higher", F.lit(0))).alias("depth"),
            ),
            f"{folder}/jump-{len(jumps)}",
        )
        jumps.append(jump)
        climbing = jump.where("up is not null").count()

    answered = nodes.select("tree", F.col("parent").alias("id")).where("id is not null").distinct()
    best = Window.partitionBy("tree").orderBy(F.desc("total"), "id")
    leaves = (
        jump.where("up is null")
        .join(answered, ["tree", "id"], "left_anti")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= branches)
    )
    path = materialize(spark, leaves.select("tree", F.col("id").alias("leaf"), "rank", "id"), f"{folder}/path")
    for step in range(len(jumps) - 1, -1, -1):
        higher = path.join(jumps[step].where("up is not null"), ["tree", "id"]).select("tree", "leaf", "rank", F.col("up").alias("id"))
        path = materialize(spark, path.union(higher), f"{folder}/path-{step}")
    return (
        path.join(jump.select("tree", "id", "depth"), ["tree", "id"])
        .join(nodes.select("tree", "id", "role", "text"), ["tree", "id"])
        .select("tree", "leaf", "rank", "depth", "role", "text")
    )


def format_paths(paths: DataFrame) -> DataFrame:
    """One conversation per path: ``tree``, ``leaf``, ``rank``, ``formatted``, ``loss_spans``."""

    kind = pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(pa.list_(pa.int32())))])

    def chats(conversations: list[list[dict]]) -> pa.Array:
        return pa.array([dict(zip(("formatted", "loss_spans"), write_chat(turns))) for turns in conversations], kind)

    @F.arrow_udf("struct<formatted:string,loss_spans:array<array<int>>>")
    def write(turns: pa.Array) -> pa.Array:
        return by_slices(turns, chats, kind)

    turns = F.array_sort(F.collect_list(F.struct("depth", "role", "text")))
    return (
        paths.groupBy("tree", "leaf", "rank")
        .agg(turns.alias("turns"))
        .select("tree", "leaf", "rank", write("turns").alias("chat"))
        .select("tree", "leaf", "rank", "chat.formatted", "chat.loss_spans")
    )


def conversation_trees(conversations: DataFrame) -> DataFrame:
    """Turns of plain conversations as reply trees of a single branch.

    Each turn answers the one before it. Turns that share a number follow each
    other by role and text, and every row is kept.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.withColumn("id", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree"),
        "id",
        F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"),
        F.lit(0.0).alias("score"),
        "role",
        "text",
    )


def chat_digests(formatted: Column, loss_spans: Column) -> Column:
    """Digests of what a formatted conversation says, read back from it.

    A struct of ``n_turns``, ``turns_sha256`` (role and text of each turn, each
    followed by a line feed), ``loss_chars`` and ``loss_sha256`` (the unescaped
    text that the loss counts) and ``formatted_chars``.
    """
    kind = pa.struct(
        [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )

    def digests(chats: list[dict]) -> pa.Array:
        rows = []
        for chat in chats:
            text = chat["text"]
            turns = read_chat(text)
            loss = "".join(unescape(text[a:b]) for a, b in chat["spans"])
            said = "".join(f"{role}\n{turn}\n" for role, turn in turns)
            hashes = [hashlib.sha256(t.encode()).hexdigest() for t in (said, loss)]
            rows.append(dict(zip([f.name for f in kind], (len(turns), hashes[0], len(loss), hashes[1], len(text)))))
        return pa.array(rows, kind)

    @F.arrow_udf("struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint>")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return by_slices(pa.StructArray.from_arrays([texts, spans], ["text", "spans"]), digests, kind)

    return read(formatted, loss_spans)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation written with the chat template, by ``conv_id``."""
    chats = format_paths(best_paths(conversation_trees(conversations)))
    return chats.select(F.col("tree").alias("conv_id"), chat_digests(F.col("formatted"), F.col("loss_spans")).alias("d")).select("conv_id", "d.*")
