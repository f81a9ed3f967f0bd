"""Format conversations as token sequences that hold shared beginnings once.

Conversations are laid in the order of their turns, so that those with the
same first turns lie together, and merged into prefix trees. A sequence lists
the turns of one tree part depth-first. Each token has a position id (its place
in its own conversation) and may attend to its own turn so far and to the
intervals of its ancestors. A tree that outgrows one sequence goes on in the
next, which repeats only the ancestors it needs; a very common first turn is
therefore spread over many tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piilens.llm.token_counts import byte_encoding, encoded
from piilens.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"
START_ID, END_ID = 50257, 50258
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
#: Conversations of one sequence at most; its tokens are bounded by a parameter.
CONVERSATIONS = 2000


def escaped(text: str) -> str:
    """Break up control strings: ``<|`` gets a backslash inside, and so does what already looks broken up."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_out(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_in(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


def chat_encoding(ranks_file: bytes) -> tiktoken.Encoding:
    """The byte-level encoder with the two control tokens of the template."""
    base = byte_encoding(ranks_file)[0]
    return tiktoken.Encoding(
        "chat", pat_str=base._pat_str, mergeable_ranks=base._mergeable_ranks, special_tokens={START: START_ID, END: END_ID}
    )


SEQUENCE = (
    "sequence_id long, tokens array<int>, position_ids array<int>,"
    "nodes array<struct<start:int,end:int,loss_start:int,loss_end:int,parent:int,ancestors:array<struct<start:int,end:int>>>>,"
    "conversations array<struct<conv_id:long,node:int>>"
)


class _Sequence:
    """One sequence being built; ``path`` is the branch of the last conversation."""

    def __init__(self):
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conversation: int, turns: list[tuple[str, str]], encode) -> None:
        shared = 0
        while shared < min(len(self.path), len(turns)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            head, body = encode(_role_out(role) + "\n"), encode(escaped(text))
            parent = self.path[-1][1] if self.path else -1
            above = self.nodes[parent] if self.path else None
            start = len(self.tokens)
            self.tokens += [START_ID, *head, *body, END_ID, *encode("\n")]
            place = self.positions[above["end"] - 1] + 1 if above else 0
            self.positions += range(place, place + len(self.tokens) - start)
            intervals = []
            if above:
                intervals = [*above["ancestors"], {"start": above["start"], "end": above["end"]}]
                if len(intervals) > 1 and intervals[-2]["end"] == intervals[-1]["start"]:
                    intervals[-2:] = [{"start": intervals[-2]["start"], "end": intervals[-1]["end"]}]
            loss = start + 1 + len(head)
            self.nodes.append({
                "start": start, "end": len(self.tokens), "loss_start": loss,
                "loss_end": loss + len(body) if role == "assistant" else loss, "parent": parent, "ancestors": intervals,
            })
            self.path.append(((role, text), len(self.nodes) - 1))
        self.conversations.append({"conv_id": conversation, "node": self.path[-1][1] if self.path else -1})


def chat_sequences(conversations: DataFrame, most_tokens: int = 65536, ranks_path: str | None = None) -> DataFrame:
    """Token sequences of all conversations (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, ties by role and text; a null role or text is
    empty; repeated rows are repeated turns; rows without a ``conv_id`` form one
    conversation without id. ``nodes`` are the turns: their token interval,
    where the loss applies (assistant texts), their parent and the intervals
    that they attend to besides themselves. ``conversations`` gives each
    conversation's last node. A sequence closes once it holds ``most_tokens``;
    a longer conversation stays whole. Other columns are not read.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Equal beginnings have equal path beginnings, so sorting by path is depth-first order.
    path = F.concat_ws("", F.transform("turns", lambda t: F.substring(F.md5(F.concat_ws("\n", t["role"], t["text"])), 1, 12)))
    laid = whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = partial(encoded, chat_encoding(ranks.value))
        number = TaskContext.get().partitionId() << 33
        open_one = _Sequence()
        for batch in batches:
            for row in batch.to_pylist():
                open_one.add(row["conv_id"], [(t["role"], t["text"]) for t in row["turns"]], encode)
                if len(open_one.tokens) >= most_tokens or len(open_one.conversations) >= CONVERSATIONS:
                    yield _batch(number, open_one)
                    number, open_one = number + 1, _Sequence()
        if open_one.conversations:
            yield _batch(number, open_one)

    return laid.select("conv_id", "turns").mapInArrow(build, SEQUENCE)


def _batch(number: int, made: _Sequence) -> pa.RecordBatch:
    node = pa.struct([*((n, pa.int32()) for n in ("start", "end", "loss_start", "loss_end", "parent")),
                      ("ancestors", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), pa.array([made.tokens], pa.list_(pa.int32())), pa.array([made.positions], pa.list_(pa.int32())),
         pa.array([made.nodes], pa.list_(node)),
         pa.array([made.conversations], pa.list_(pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])))],
        names=["sequence_id", "tokens", "position_ids", "nodes", "conversations"],
    )


def read_back(sequences: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Conversations read from their sequences alone: each one's turns, its text under the loss and its formatted length.

    Follows the attention intervals of a conversation's last turn, decodes
    those tokens and parses the template.
    """
    spark = sequences.sparkSession
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = chat_encoding(ranks.value)
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                tokens = np.array(one.column(1).flatten())
                nodes, out, done = one.column(3).to_pylist()[0], [], {}
                for item in one.column(4).to_pylist()[0]:
                    if item["node"] not in done:
                        done[item["node"]] = _parsed(tokens, nodes, item["node"], encoding)
                    out.append({"conv_id": item["conv_id"]} | done[item["node"]])
                yield pa.RecordBatch.from_pylist(out, schema=READ)

    return sequences.mapInArrow(parse, "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long")


READ = pa.schema([
    ("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ("loss_text", pa.string()), ("formatted_chars", pa.int64()),
])


def _parsed(tokens: np.ndarray, nodes: list[dict], leaf: int, encoding: tiktoken.Encoding) -> dict:
    if leaf < 0:
        return {"turns": [], "loss_text": "", "formatted_chars": 0}
    last = nodes[leaf]
    line = "".join(encoding.decode(tokens[i["start"] : i["end"]].tolist()) for i in [*last["ancestors"], last])
    losses = []
    while leaf >= 0:
        losses.append(unescaped(encoding.decode(tokens[nodes[leaf]["loss_start"] : nodes[leaf]["loss_end"]].tolist())))
        leaf = nodes[leaf]["parent"]
    turns = [{"role": _role_in(m[1]), "text": unescaped(m[2])} for m in TURN.finditer(line)]
    return {"turns": turns, "loss_text": "".join(reversed(losses)), "formatted_chars": len(line)}
