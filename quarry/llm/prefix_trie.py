"""The trie of shared beginnings of conversations.

A conversation is a sequence of turns, each known by a digest of its role and
text.  Sorted sequences that share a beginning are neighbours.  The longest
common prefix (LCP) of every sequence with the one before it is kept, with a
sparse table of range minima over these lengths.  A prefix of any sequence
then finds its first and last member by two independent binary searches, and
sums over its members are differences of running totals.

Sequences are sorted in blocks of bounded size.  A prefix that goes on beyond
its block gives one partial row for each block; partial rows are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .mixing import keep

DIGEST = 16
NO_IDS = hashlib.sha256(b"").hexdigest()
ID_GROUP = 512
#: What one task sorts at most, in turns of different sequences.
BLOCK_TURNS = 200_000
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class RangeMinimum:
    """A sparse table: minima of all runs of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.runs = [values]
        while 2 << (len(self.runs) - 1) <= len(values):
            last, step = self.runs[-1], 1 << (len(self.runs) - 1)
            self.runs.append(np.minimum(last[:-step], last[step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        size = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(first), self.runs[0].dtype)
        for k in np.unique(size):
            at = size == k
            out[at] = np.minimum(self.runs[k][first[at]], self.runs[k][last[at] + 1 - (1 << int(k))])
        return out

    def reach_right(self, at: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The last place up to which all values behind ``at`` are at least ``floor``."""
        place, n = at.copy(), len(self.runs[0])
        for k in range(len(self.runs) - 1, -1, -1):
            inside = place + (1 << k) < n
            far = np.where(inside, self.runs[k][np.where(inside, place + 1, 0)], -2)
            place = np.where(far >= floor, place + (1 << k), place)
        return place

    def reach_left(self, at: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The first place from which on all values behind it, up to ``at``, are at least ``floor``."""
        place = at.copy()
        for k in range(len(self.runs) - 1, -1, -1):
            inside = place - (1 << k) >= 0
            far = np.where(inside, self.runs[k][np.where(inside, place - (1 << k) + 1, 0)], -2)
            place = np.where(far >= floor, place - (1 << k), place)
        return place


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two keys share."""
    n = min(len(a), len(b)) // DIGEST
    x, y = (np.frombuffer(k, np.uint8, n * DIGEST).reshape(n, DIGEST) for k in (a, b))
    unlike = np.flatnonzero((x != y).any(1))
    return int(unlike[0]) if len(unlike) else n


class Blocks:
    """How the sorted blocks hang together: their numbers, and the turns that all of a block or two neighbours share."""

    def __init__(self, ends: list[tuple[int, bytes, bytes]]):
        self.place = {block: i for i, (block, _, _) in enumerate(ends)}
        self.before = np.array([-1] + [common_turns(a[2], b[1]) for a, b in zip(ends, ends[1:])] + [-1])
        self.through = np.minimum([common_turns(first, last) for _, first, last in ends], self.before[:-1])

    def owner(self, at: int, depths: np.ndarray) -> np.ndarray:
        """The block in which a prefix begins that reaches block ``at`` from an earlier one."""
        least = np.minimum.accumulate(self.through[:at][::-1])[::-1]
        return np.searchsorted(least, depths, "left") - 1


def block_nodes(table: pa.Table, blocks: Blocks) -> pa.Table:
    """Nodes of one block's sequences (block, key, lengths, conv_id, convs, ends), with sums over what the block holds of them."""
    table = table.sort_by("key")
    at, m = blocks.place[table["block"][0].as_py()], len(table)
    sizes = np.array([len(k.as_buffer()) // DIGEST for k in table["key"].combine_chunks()])
    starts = np.cumsum(sizes) - sizes
    turns = np.frombuffer(b"".join(table["key"].to_pylist()), np.uint64).reshape(-1, 2)
    totals = np.concatenate(([0], np.cumsum(table["lengths"].combine_chunks().flatten().to_numpy(zero_copy_only=False))))
    up_to = lambda rows, depth: totals[starts[rows] + np.maximum(depth, 0)] - totals[starts[rows]]

    shared = np.minimum(sizes[1:], sizes[:-1])
    row = np.repeat(np.arange(1, m), shared)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(shared) - shared, shared)
    unlike = np.flatnonzero((turns[starts[row] + depth] != turns[starts[row - 1] + depth]).any(1))
    lcp = np.concatenate(([blocks.before[at]], shared))
    lcp[row[unlike[::-1]]] = depth[unlike[::-1]]  # of several differences in a row the first is written last
    after = blocks.before[at + 1]

    ids, convs = table["conv_id"].to_numpy(), table["convs"].to_numpy()
    longest, least_id = RangeMinimum(lcp), RangeMinimum(ids)
    running = lambda values: np.concatenate(([0], np.cumsum(values)))
    whole = up_to(np.arange(m), sizes)
    members, text, new = running(convs), running(convs * whole), running(whole - up_to(np.arange(m), lcp))
    leaves = running(np.append(lcp[1:], after) < sizes)
    branches = np.sort(lcp * (m + 1) + np.arange(m))

    grown = sizes - lcp
    row, depth = np.repeat(np.arange(m), grown), np.arange(grown.sum()) - np.repeat(np.cumsum(grown) - grown, grown)
    depth += lcp[row] + 1
    going_on = np.arange(lcp[0] + 1)  # prefixes that reach this block from the one before
    row, depth = np.concatenate((np.zeros(len(going_on), int), row)), np.concatenate((going_on, depth))
    own = np.arange(len(row)) >= len(going_on)

    def extent(row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last row of the prefixes, whether they go beyond the block, and the block they begin in."""
        first, last = longest.reach_left(row, depth), longest.reach_right(row, depth)
        from_left = (first == 0) & (lcp[0] >= depth)
        return first, last, from_left | (last == m - 1) & (after >= depth), np.where(from_left, blocks.owner(at, depth), at)

    first, last, split, owner = extent(row, depth)
    n = members[last + 1] - members[first]
    head = up_to(row, depth - 1)
    children = np.searchsorted(branches, depth * (m + 1) + last, "right") - np.searchsorted(branches, depth * (m + 1) + first) + (own & (sizes[row] > depth))
    saved = (text[last + 1] - text[first] - n * head) - (new[last + 1] - new[first] + np.where(own, up_to(row, lcp[row]) - head, 0))
    up_first, up_last, up_split, up_owner = extent(row, np.maximum(depth - 1, 0))
    ends = table["ends"].combine_chunks().take(pa.array(row, mask=~(own & (sizes[row] == depth))))
    root = depth == 0
    return pa.table({
        "conv_id": least_id.least(first, last), "depth": depth, "parent_conv_id": pa.array(least_id.least(up_first, up_last), mask=root | up_split),
        "n_convs": n, "n_children": children, "n_leaves": leaves[last + 1] - leaves[first], "saved_tokens": saved, "ends_sha256": ends,
        "part_of": pa.array(owner, mask=~split), "below": pa.array(up_owner, mask=root | ~up_split)})


NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
        "part_of long, below long")


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """(key, lengths, conv_id, convs, ends) of ``conversations`` (conv_id, key, lengths): each sequence once, with its least id and a hash of all ids.

    Ids are first joined in groups of neighbours, then hashed in order as they
    stream by, so a sequence that very many conversations repeat needs no memory.
    """
    groups = conversations.groupBy("key", F.floor(F.col("conv_id") / ID_GROUP).alias("part")).agg(
        F.first("lengths").alias("lengths"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("convs"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, key, lengths, least, convs, ends = [], None, None, 0, 0, None

        def table() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 5
            types = (pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "lengths", "conv_id", "convs", "ends"])

        for batch in batches:
            for k, more, first, n, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "lengths", "conv_id", "convs", "ids"))):
                if k != key:
                    if ends:
                        out.append((key, lengths, least, convs, ends.hexdigest()))
                    key, lengths, least, convs, ends = k, more, first, n, hashlib.sha256(ids.encode())
                else:
                    convs += n
                    ends.update(f",{ids}".encode())
            yield table()
            out = []
        if ends:
            out.append((key, lengths, least, convs, ends.hexdigest()))
        yield table()

    return groups.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(
        join, "key binary, lengths array<long>, conv_id long, convs long, ends string")


def sequence_columns(turns: Column | str) -> tuple[Column, Column]:
    """The columns key and lengths from an array of turns (digest, length)."""
    return (F.unhex(F.array_join(F.transform(turns, lambda t: t["digest"]), "")).alias("key"),
            F.transform(turns, lambda t: t["length"]).alias("lengths"))


def turn_lists(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(conv_id, turns): every conversation's turns (digest, length) in order, null first; equal ones go by role, then by digest.

    A null role or text is empty.  Rows without a conversation's id take no part.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return (turns.select(F.col(id_col).cast("long").alias("conv_id"),
                         F.struct(F.col(turn_col).alias("turn"), role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("length")).alias("turn"))
            .where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["length"].alias("length"))).alias("turns")))


def prefix_trie(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every distinct beginning of ``conversations`` (conv_id, turns), one row each.

    A node is a sequence of first turns, from the empty one at the root; its
    members are the conversations that start with it.  ``conv_id`` is the least
    member, ``parent_conv_id`` that of the beginning one turn shorter.
    ``n_leaves`` counts beginnings below or at the node that nobody continues.
    ``saved_tokens`` adds up, over the same beginnings, the length of the last
    turn's text for every member but one: what a cache of shared beginnings saves.
    ``ends_sha256`` hashes the ascending ids of conversations that end at the node.

    ``turns`` comes from ``turn_lists``; it may be empty, but not null.  Without
    conversations there is no node.  An id that occurs twice counts twice.
    The turns of one conversation must fit into a task, at 24 bytes each.
    """
    sequences = keep(distinct_sequences(conversations.select("conv_id", *sequence_columns("turns"))), "sequences")
    size = sequences.agg(F.sum(F.size("lengths") + 1)).first()[0]
    if not size:
        return sequences.sparkSession.createDataFrame([], NODE).drop("part_of", "below")
    ranged = keep(sequences.repartitionByRange(-(-size // block_turns), "key").withColumn("block", F.spark_partition_id()), "ranged")
    ends = ranged.groupBy("block").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("first").collect()
    blocks = Blocks([tuple(r) for r in ends])
    nodes = keep(ranged.groupBy("block").applyInArrow(lambda table: block_nodes(table, blocks), NODE), "nodes")
    split = keep(nodes.where("part_of IS NOT NULL").groupBy("part_of", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in SUMS),
        F.max("ends_sha256").alias("ends_sha256"), F.min("below").alias("below")), "split-nodes")
    done = nodes.where("part_of IS NULL").drop("part_of").unionByName(split.drop("part_of"))
    parents = split.select(F.col("part_of").alias("below"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("split_parent"))
    found = (done.where("below IS NOT NULL").join(parents, ["below", "depth"]).withColumn("parent_conv_id", F.col("split_parent")))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    return (done.where("below IS NULL").select(columns).unionByName(found.select(columns))
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS))))
