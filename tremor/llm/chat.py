"""Chat formatting from reply trees.

Messages form trees: each names the message it answers. Self-joins on a jump pointer
that doubles its reach find, in a number of rounds logarithmic in the depth, the
score and length of the path from the root to every leaf. Leaves are ranked per
tree, the best paths are listed with the same pointers, and each becomes one
conversation in a turn-marking template with a loss mask over the assistant's texts.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremor.llm.common import map_batches, stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without ``<|``: a backslash more between the two signs. Undone by :func:`unescape`."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation in the template, and the spans (code points) that a model learns from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN_START}{_role_line(role)}\n", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, f"{TURN_END}\n"]
        at += len(head) + len(body) + len(TURN_END) + 1
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that :func:`format_turns` was given."""
    return [(_role_of(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every reply tree.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` (null at a
    root), ``score`` and any further columns. Paths are ranked by mean score, then
    length, then smallest leaf. A message whose parent is missing is a root; a null
    score counts as zero, and messages with a null ``tree`` form one tree. Returns the messages of each chosen path with its ``branch``
    number (from 1) and ``position`` (from 0 at the root), which replace columns of these names.
    Messages whose parents lead into a cycle have no root and are left out.
    """
    messages = messages.drop("branch", "position")
    messages = messages.withColumn("tree", F.struct("tree"))  # unlike a plain null, one in a struct equals itself in joins
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    present = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("_present"))
    state = nodes.join(present, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("_present"), F.col("parent")).alias("up"), "score", F.lit(1).cast("long").alias("length"))
    levels = [stored(state, "reply-paths")]
    deepest = levels[0].count()
    # A path without a root after as many steps as there are messages runs in a cycle.
    while 2 ** (len(levels) - 1) <= deepest and not levels[-1].where("up is not null").isEmpty():
        low = levels[-1]
        high = low.select("tree", F.col("node").alias("up"), F.col("up").alias("_up"),
                          F.col("score").alias("_score"), F.col("length").alias("_length"))
        climbed = low.where("up is not null").join(high, ["tree", "up"]).select(
            "tree", "node", F.col("_up").alias("up"), (F.col("score") + F.col("_score")).alias("score"),
            (F.col("length") + F.col("_length")).alias("length"))
        # Paths that have reached their root take no further part in the joins.
        levels.append(stored(climbed.unionByName(low.where("up is null")), "reply-paths"))

    answered = nodes.select("tree", F.col("parent").alias("node")).where("node is not null").distinct()
    leaves = levels[-1].where("up is null").join(answered, ["tree", "node"], "left_anti")
    rank = Window.partitionBy("tree").orderBy((F.col("score") / F.col("length")).desc(), F.col("length").desc(), "node")
    chosen = leaves.withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= branches)
    path = stored(chosen.select("tree", "branch", "node", (F.col("length") - 1).alias("position")), "chosen-paths")
    for reach, level in enumerate(levels[:-1]):  # the pointers of a level reach 2 ** level messages up
        jump = level.where("up is not null").select("tree", "node", "up")
        above = path.join(jump, ["tree", "node"]).select(
            "tree", "branch", F.col("up").alias("node"), (F.col("position") - 2 ** reach).alias("position"))
        path = stored(path.unionByName(above), "chosen-paths")
    return messages.join(path, ["tree", "node"]).withColumn("tree", F.col("tree.tree"))


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Plain threads as reply trees: each row answers the one before it.

    Rows are ordered by turn (null last), then role and text; repeated rows stay. Rows
    with a null ``conv_id`` form one thread.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("node")).select(
        F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        F.lit(1.0).alias("score"), "role", "text")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One conversation per chosen path: ``tree``, ``branch``, ``formatted`` and ``loss_spans``.

    Null roles and texts count as empty.
    """
    turn = F.struct("position", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    paths = best_paths(messages, branches).groupBy("tree", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def write(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column(2).to_pylist()]
        spans = [[{"start": a, "end": b} for a, b in x[1]] for x in out]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([x[0] for x in out], pa.string()), pa.array(spans, kind)],
            ["tree", "branch", "formatted", "loss_spans"])

    kind = messages.schema["tree"].dataType.simpleString()
    return map_batches(paths, write, f"tree {kind}, branch int, formatted string, loss_spans array<struct<start: long, end: long>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and SHA-256 digests."""
    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            turns = parse_turns(text)
            learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
            said = "".join(f"{role}\n{body}\n" for role, body in turns)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        counts, turns_sha, loss, loss_sha, chars = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(turns_sha), pa.array(loss, pa.int64()),
             pa.array(loss_sha), pa.array(chars, pa.int64())],
            ["tree", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["tree"].dataType.simpleString()
    return map_batches(formatted.select("tree", "formatted", "loss_spans"), read,
                       f"tree {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
