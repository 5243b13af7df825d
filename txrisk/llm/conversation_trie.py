"""The tree of shared beginnings of conversations, from vertical bitmaps.

Conversations that begin with the same turns share the nodes of these turns.
They are dealt into shards of neighbouring ids. In a shard, an index holds for
every position and turn the set of conversations with that turn there, as the
bits of one number. Going down the tree, a node's set intersected with such an
entry is the set of a child; its bits are counted, and those conversations that
have no further turn end at the node. Nodes of several shards are then merged.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.text import word_count
from txrisk.sources.staging import Staging

#: Conversations of a shard, which are the bits of a set.
SHARD_BITS = 12
LOCAL_NODES = (
    "shard long, node binary, parent binary, depth int, n_words long, n long, first long, "
    "place int, last int, ends array<long>"
)


@dataclass(frozen=True)
class ConversationTrie:
    """``nodes``: one row per node with ``node`` (its identity), ``conv_id``
    (the smallest conversation in it), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below it or
    itself) and ``saved_words``: words that needn't be processed again when
    every node in the subtree is processed once.

    ``ends``: (node, shard, conv_ids), the ascending ids of the conversations
    that end at a node, one row per shard; shards ascend with the ids.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> ConversationTrie:
    """Build the tree from ``turns`` of (conv_id, turn, role, text).

    ``conversations`` may list further ids; those without turns end at the
    root, which is a node of depth 0 without a turn. Turns are in order of
    ``turn``, null first; turns with the same number are ordered by a hash of
    their content. Null roles and texts count as empty, and rows without a
    ``conv_id`` (an integer) are left out. Without conversations there is no
    root either. Other columns don't matter.

    Texts stay where they are read; only their digests are moved. A task holds
    the turns of one shard, so a conversation has to fit into it.
    """
    staging = Staging(turns.sparkSession, "conversation-trie")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    hashed = turns.filter("conv_id is not null").select(
        F.col("conv_id").alias("of"), "turn", F.unhex(F.md5(content)).alias("key"), word_count(text).alias("n_words")
    )
    hashed = staging.table(hashed)
    ids = hashed.select(F.col("of").alias("conv_id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").filter("conv_id is not null"))
    # numbers ascend with the ids, and gaps between partitions are multiples of a shard
    ids = ids.distinct().repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    ids = staging.table(ids.select("conv_id", F.monotonically_increasing_id().alias("number")))
    in_order = F.row_number().over(Window.partitionBy("of").orderBy(F.asc_nulls_first("turn"), "key"))
    placed = ids.join(hashed.withColumn("position", in_order), F.col("conv_id") == F.col("of"), "left").select(
        F.shiftright("number", SHARD_BITS).alias("shard"), "conv_id", F.coalesce("position", F.lit(0)).alias("position"),
        "key", F.coalesce("n_words", F.lit(0)).alias("n_words"),
    )
    local = staging.table(placed.groupBy("shard").applyInPandas(_nodes_of_shard, LOCAL_NODES))

    merged = local.groupBy("node").agg(
        F.min("shard").alias("first_shard"), F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"),
        F.first("depth").alias("depth"), F.first("parent").alias("parent"),
    )
    merged = staging.table(merged)
    children = merged.groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("n_children"))
    merged = staging.table(
        merged.join(children, F.col("node") == F.col("of"), "left").drop("of").fillna(0, ["n_children"])
    )

    # a node is counted as its own only in the first shard that has it
    owner = merged.select(F.col("node").alias("of"), "first_shard", (F.col("n_children") == 0).alias("leaf"))
    is_own = F.col("shard") == F.col("first_shard")
    marked = local.join(owner, F.col("node") == F.col("of")).select(
        "shard", "node", "place", "last",
        ((F.col("n") - is_own.cast("long")) * F.col("n_words")).alias("saved"),
        (is_own & F.col("leaf")).cast("long").alias("leaves"),
    )
    sums = marked.groupBy("shard").applyInPandas(_subtree_sums, "node binary, saved long, leaves long")
    sums = sums.groupBy(F.col("node").alias("of")).agg(F.sum("saved").alias("saved_words"), F.sum("leaves").alias("n_leaves"))
    parents = merged.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (
        merged.join(sums, F.col("node") == F.col("of"))
        .join(parents, F.col("parent") == F.col("above"), "left")
        .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words")
    )
    return ConversationTrie(nodes, local.filter(F.size("ends") > 0).select("node", "shard", F.col("ends").alias("conv_ids")))


def _nodes_of_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """The shard's nodes, each before its descendants. ``place`` numbers them,
    and ``last`` is the place of the last descendant."""
    rows = rows.sort_values(["conv_id", "position"], ignore_index=True)
    ids = rows["conv_id"].unique().tolist()
    number = {conv: i for i, conv in enumerate(ids)}
    turns: list[list[tuple[bytes, int]]] = [[] for _ in ids]
    holders: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for conv, position, key, n_words in zip(rows["conv_id"], rows["position"], rows["key"], rows["n_words"]):
        if position:
            i = number[conv]
            turns[i].append((bytes(key), n_words))
            holders[position, bytes(key)] |= 1 << i
    for i, own in enumerate(turns):
        ended[len(own)] |= 1 << i

    found, above = [], []
    waiting = [((1 << len(ids)) - 1, 0, b"", None, 0, -1)]
    while waiting:
        members, depth, node, parent, n_words, parent_place = waiting.pop()
        place = len(found)
        ends = members & ended[depth]
        smallest = ids[_lowest(members)]
        found.append([node, parent, depth, n_words, members.bit_count(), smallest, place, place, [ids[i] for i in _bits(ends)]])
        above.append(parent_place)
        left = members ^ ends
        while left:
            key, words = turns[_lowest(left)][depth]
            child = members & holders[depth + 1, key]
            left ^= child
            waiting.append((child, depth + 1, hashlib.blake2b(node + key, digest_size=16).digest(), node, words, place))
    for place in range(len(found) - 1, 0, -1):
        up = found[above[place]]
        up[7] = max(up[7], found[place][7])
    names = [field.split()[0] for field in LOCAL_NODES.split(", ")]
    out = pd.DataFrame(found, columns=names[1:])
    out.insert(0, "shard", rows["shard"].iloc[0])
    return out


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _subtree_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over every node and its descendants, which follow it directly."""
    rows = rows.sort_values("place")
    out = {"node": rows["node"]}
    for column in ("saved", "leaves"):
        through = np.concatenate([[0], np.cumsum(rows[column].to_numpy())])
        out[column] = through[rows["last"].to_numpy() + 1] - through[rows["place"].to_numpy()]
    return pd.DataFrame(out)


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the SHA-256 of the comma-joined ascending ids that
    end at a node, in hex. The ids pass by in order and are never gathered."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, joined = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"], batch["conv_ids"]):
                if node is not None and key != node:
                    done.append((node, joined.hexdigest()))
                    joined = hashlib.sha256()
                elif node is not None:
                    joined.update(b",")
                joined.update(",".join(map(str, ids)).encode())
                node = key
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, joined.hexdigest())], columns=["node", "ends_sha256"])

    ordered = ends.repartition("node").sortWithinPartitions("node", "shard")
    return ordered.mapInPandas(digest, "node binary, ends_sha256 string")
