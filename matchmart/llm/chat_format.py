"""Conversations as a prefix tree of tokens.

Conversations that begin with the same turns share those turns' tokens.  The
tree is written depth first as one stream, each shared turn once: sorted by
their turns, every conversation adds only what none before it had.  Such a
branch carries the position of its first token in the conversation and the
intervals of the stream that hold its earlier turns, which is all that its
tokens may attend to besides themselves.

The order comes from a range sort and stream offsets from sums per partition,
so no tree is gathered in one task, however many conversations share a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.packing import byte_bpe, token_ids
from matchmart.session import saved

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that this template or other common ones give a meaning.
CONTROL = (
    TURN, TEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|user|>", "<|assistant|>", "<|system|>",
    "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
LEARNED_ROLE = "assistant"
_CONTROL = re.compile("|".join(f"(?<={re.escape(x[0])})(?={re.escape(x[1:])})" for x in CONTROL))


def escape(text: str) -> str:
    """Double every backslash, then put one behind the first character of each control string."""
    return _CONTROL.sub(r"\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return re.sub(r"\\(\\?)", r"\1", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = [turn.removesuffix(END).split(TEXT) for turn in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def encoded_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every conversation's tokens, and for each turn its end, the span to learn and a digest of all turns so far."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer_dir)
        for batch in batches:
            out = []
            for conversation in batch.column(1).to_pylist():
                ids, ends, learned, path, digest = [], [], [], [], b""
                for x in conversation:
                    digest = hashlib.blake2b(repr((x["role"], x["text"])).encode(), key=digest, digest_size=16).digest()
                    ids += encoder.encode_ordinary(TURN + escape(x["role"]) + TEXT)
                    start = len(ids)
                    ids += token_ids(escape(x["text"]), tokenizer_dir, set())
                    learned.append({"from": start, "to": len(ids) if x["role"] == LEARNED_ROLE else start})
                    ids += encoder.encode_ordinary(END)
                    ends.append(len(ids))
                    path.append(digest)
                out.append((ids, ends, learned, path))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True) if out else [[]] * 4, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", "ids", "ends", "learned", "path"])

    span = pa.struct([("from", pa.int32()), ("to", pa.int32())])
    kinds = [pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(span), pa.list_(pa.binary())]
    return grouped.mapInArrow(encode, "conv_id long, ids array<int>, ends array<int>, learned array<struct<from:int,to:int>>, path array<binary>")


def prefix_tree(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The tree's branches, one row per conversation.

    ``turns`` has conv_id, turn, role and text; turns of a conversation are
    ordered by these columns, repeated rows count as turns, and null roles and
    texts as empty.  Returns conv_id; token_ids, the tokens that this
    conversation adds (none if another has the same turns); start, their place
    in the stream; position, that of the first of them in the conversation;
    learned, the spans of assistant texts in them; and attends, the stream's
    intervals with the earlier turns, in order.
    """
    encoded = saved(encoded_conversations(turns, tokenizer_dir), "encoded-conversations")
    ordered = encoded.orderBy("path", "conv_id").withColumn("rank", F.monotonically_increasing_id())
    ordered = saved(ordered, "ordered-conversations")
    turn = F.explode(F.arrays_zip("path", "ends", F.concat(F.array(F.lit(0)), "ends").alias("begins")))
    nodes = ordered.select("rank", turn.alias("turn")).where("turn.path IS NOT NULL").select("rank", "turn.*")
    owners = nodes.groupBy("path").agg(F.min("rank").alias("owner"))
    shared = nodes.join(owners, "path").groupBy("rank", "owner").agg(F.min("begins").alias("low"), F.max("ends").alias("high"))
    shared = saved(shared, "shared-turns")

    own = shared.where("rank = owner").select("rank", "low", "high")
    part = F.shiftright("rank", 33)
    sizes = own.groupBy(part.alias("part")).agg(F.sum(F.col("high") - F.col("low")).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    starts = own.withColumn("part", part).withColumn("inside", F.coalesce(F.sum(F.col("high") - F.col("low")).over(within), F.lit(0)))
    starts = saved(starts.join(sizes, "part").select("rank", "low", "high", (F.col("before") + F.col("inside")).alias("start")), "branches")

    interval = F.struct(F.col("start").alias("from"), (F.col("start") + F.col("high") - F.col("low")).alias("to"))
    attends = (
        shared.where("rank != owner")
        .join(starts.select(F.col("rank").alias("owner"), "start"), "owner")
        .groupBy("rank")
        .agg(F.array_sort(F.collect_list(interval)).alias("attends"))
    )
    low, high = F.coalesce("low", F.lit(0)), F.coalesce("high", F.lit(0))
    learned = F.transform("learned", lambda x: F.struct((x["from"] - low).alias("from"), (x["to"] - low).alias("to")))
    return (
        ordered.join(starts, "rank", "left")
        .join(attends, "rank", "left")
        .select(
            "conv_id",
            F.slice("ids", low + 1, high - low).alias("token_ids"),
            "start",
            F.when(F.col("start").isNotNull(), low).alias("position"),
            F.filter(learned, lambda x: (x["from"] >= 0) & (x["to"] > x["from"]) & (x["to"] <= high - low)).alias("learned"),
            F.coalesce("attends", F.array().cast("array<struct<from:bigint,to:bigint>>")).alias("attends"),
        )
    )


def read_conversations(tree: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Put every conversation together again from the tokens that its last one attends to.

    ``tree`` is a stored result of ``prefix_tree``.  Returns conv_id, formatted
    (the whole text), turns (role and text) and learned (the texts under the
    loss mask).
    """
    whole = F.struct(F.col("start").alias("from"), (F.col("start") + F.size("token_ids")).alias("to"))
    seen = tree.select("conv_id", F.explode(F.concat("attends", F.when(F.col("start").isNotNull(), F.array(whole)).otherwise(F.array()))).alias("seen"))
    stream = tree.where("start IS NOT NULL").select("start", "token_ids", "learned")
    parts = seen.select("conv_id", F.col("seen.from").alias("start"), "seen.to").join(stream, "start")
    length = (F.col("to") - F.col("start")).cast("int")
    part = F.struct(
        "start",
        F.slice("token_ids", 1, length).alias("ids"),
        F.filter("learned", lambda x: x["to"] <= length).alias("learned"),
    )
    gathered = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer_dir)
        for batch in batches:
            formatted, turns, learned = [], [], []
            for parts in batch.column(1).to_pylist():
                formatted.append(encoder.decode([i for part in parts for i in part["ids"]]))
                turns.append([{"role": role, "text": text} for role, text in parse(formatted[-1])])
                learned.append([unescape(encoder.decode(part["ids"][x["from"] : x["to"]])) for part in parts for x in part["learned"]])
            columns = [batch.column(0), pa.array(formatted, pa.string()), pa.array(turns, pa.list_(turn)), pa.array(learned, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "turns", "learned"])

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return gathered.mapInArrow(decode, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned array<string>")


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format all conversations, read them back and describe what came back."""
    read = read_conversations(saved(prefix_tree(turns, tokenizer_dir), "prefix-tree"), tokenizer_dir)
    all_turns = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
