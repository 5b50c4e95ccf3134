"""The prefix trie of conversations: what they have in common, turn by turn.

Two conversations share a node for every number of first turns in which they
agree. A trie shows which openings are common and how many words a cache of
shared prefixes saves in training or serving.

Most prefixes belong to one conversation alone. A count-min sketch of prefix
digests proves that for nearly all of them: an estimate is never too low, so one
means one. From the first such prefix on, a conversation's nodes are its own and
are written where they are; only prefixes that may be shared are shuffled and
grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from candela.llm.mixing import word_count
from candela.llm.work import if_small, keep

NODE = ["depth", "d1", "d2"]
LEAST_WIDTH, MOST_WIDTH = 1 << 16, 1 << 25
SLICE = 1 << 16
IDS_PER_PIECE_BITS = 12


def _prefixes(turns: DataFrame, conversations: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """A row per conversation and number of first turns, with two digests of those turns.

    A digest is the exclusive or of a hash per turn and place, so a running
    window gives it, and the texts themselves are never shuffled.
    """
    turn = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    hashed = turns.select("conv_id", *order, F.xxhash64(F.lit(1), *turn).alias("t1"), F.xxhash64(F.lit(2), *turn).alias("t2"), word_count(F.col("text")).alias("words"))
    by_turn = Window.partitionBy("conv_id").orderBy(*[F.col(c).asc_nulls_first() for c in order], "t1", "t2")
    placed = hashed.withColumn("depth", F.row_number().over(by_turn).cast("bigint"))
    own = {d: F.xxhash64("depth", t) for d, t in (("d1", "t1"), ("d2", "t2"))}
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    found = placed.select("conv_id", "depth", "words", *[F.bit_xor(h).over(so_far).alias(d) for d, h in own.items()], *[h.alias(f"own_{d}") for d, h in own.items()], F.lead("depth").over(by_turn).isNull().alias("last"))
    found = found.select("conv_id", *NODE, *[F.col(d).bitwiseXOR(F.col(f"own_{d}")).alias(f"p{d[1]}") for d in own], "words", "last")
    zero = F.lit(0).cast("bigint")
    rooted = found.where("depth = 1").select("conv_id", F.lit(False).alias("last")).unionByName(conversations.select("conv_id", F.lit(True).alias("last")))
    roots = rooted.where("conv_id is not null").groupBy("conv_id").agg(F.min("last").alias("last"))
    return found.unionByName(roots.select("conv_id", *[zero.alias(c) for c in (*NODE, "p1", "p2", "words")], "last"))


def _repeated_buckets(prefixes: DataFrame, width: int) -> np.ndarray:
    """A count-min sketch with a row per digest, cut down to a bit per bucket: counted twice or more.

    Tasks count up to two in arrays of ``width`` bytes; slices of these are
    added up by Spark, and only the bits reach the driver, MOST_WIDTH / 4 bytes
    at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, width), dtype=np.uint8)
        for batch in batches:
            for row, digests in zip(counts, batch.columns):
                buckets, times = np.unique(digests.to_numpy() & (width - 1), return_counts=True)
                row[buckets] = np.minimum(row[buckets] + np.minimum(times, 2), 2)
        parts = counts.reshape(-1, SLICE)
        for i in np.flatnonzero(parts.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([int(i)]), pa.array([parts[i].tobytes()])], names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([current]), pa.array([np.packbits(total > 1).tobytes()])], names=["slice", "counts"])
        for batch in batches:
            for i, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if i != current:
                    if current is not None:
                        yield done()
                    current, total = i, np.zeros(SLICE, dtype=np.uint8)
                total = np.minimum(total + np.frombuffer(data.as_buffer(), dtype=np.uint8), 2)
        if current is not None:
            yield done()

    schema = "slice bigint, counts binary"
    counted = prefixes.select("d1", "d2").mapInArrow(count, schema)
    added = counted.repartition("slice").sortWithinPartitions("slice").mapInArrow(add, schema)
    bits = np.zeros((2 * width // SLICE, SLICE // 8), dtype=np.uint8)
    for i, data in added.collect():
        bits[i] = np.frombuffer(data, dtype=np.uint8)
    return bits.reshape(2, -1)


def _screened(prefixes: DataFrame) -> DataFrame:
    """Add ``alone_from``: the first depth at which the sketch proves a conversation to be alone."""
    width = min(max(1 << (4 * prefixes.count()).bit_length(), LEAST_WIDTH), MOST_WIDTH)
    shared = prefixes.sparkSession.sparkContext.broadcast(_repeated_buckets(prefixes, width))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone = np.zeros(batch.num_rows, dtype=bool)
            for bits, name in zip(shared.value, ("d1", "d2")):
                bucket = batch.column(name).to_numpy() & (width - 1)
                alone |= (bits[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8)) & 1 == 0
            yield batch.append_column("alone", pa.array(alone))

    flagged = prefixes.mapInArrow(screen, "conv_id bigint, depth bigint, d1 bigint, d2 bigint, p1 bigint, p2 bigint, words bigint, last boolean, alone boolean")
    first = F.min(F.when(F.col("alone"), F.col("depth"))).over(Window.partitionBy("conv_id"))
    return flagged.withColumn("alone_from", first).drop("alone")


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node: SHA-256 of the ids in ``ends``, ascending and joined by commas.

    Ids close to each other are joined first; a task then reads a node's pieces
    in order and holds one at a time, however many conversations end there.
    """
    pieces = ends.groupBy(*NODE, F.shiftright("conv_id", IDS_PER_PIECE_BITS).alias("piece")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        done = lambda: pa.RecordBatch.from_arrays([*[pa.array([v]) for v in node], pa.array([state.hexdigest()])], names=[*NODE, "ends_sha256"])
        for batch in batches:
            for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
                if key != node:
                    if node is not None:
                        yield done()
                    node, state = key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
        if node is not None:
            yield done()

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
    return ordered.mapInArrow(digest, "depth bigint, d1 bigint, d2 bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, order: tuple[str, ...] = ("turn",)) -> DataFrame:
    """The trie's nodes; ``conv_id`` (the smallest conversation that passes it) and ``depth`` name one.

    ``turns`` has conv_id (an integer), the ``order`` columns (null first), role
    and text; null roles and texts count as empty, and turns that share a place
    are taken in an order that only depends on them. ``conversations`` may name
    conversations without turns; these end at the root. Rows without a
    conv_id belong to no conversation and are left out; without any
    conversation there is no root. Other columns are ignored.

    Returns conv_id, depth, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes below, or the node itself),
    ``saved_tokens`` (words that need not be repeated if every node below and
    the node itself is stored once) and ``ends_sha256``, a digest of the
    conversations that end at the node.
    """
    turns = turns.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("bigint"))
    others = conversations if conversations is not None else turns.limit(0)
    rows = keep(_screened(keep(_prefixes(turns, others.select(F.col("conv_id").cast("bigint").alias("conv_id")), order))))
    open_ = rows.where("alone_from is null or depth < alone_from")
    tails = rows.where("depth >= alone_from")

    nodes = keep(open_.groupBy(*NODE).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("first"), F.min("p1").alias("p1"), F.min("p2").alias("p2"), F.min("words").alias("words"), F.min("last").alias("childless")))
    heads = tails.where("depth = alone_from").select(*NODE, "p1", "p2", F.col("conv_id").alias("first"))

    # Every node counts once, for its first conversation, which passes all nodes above it too.
    saved = nodes.select(F.col("first").alias("conv_id"), "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), "childless")
    upward = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    leaf = F.when(F.col("alone_from").isNotNull(), 1).when(F.col("childless"), 1).otherwise(0)
    passed = open_.join(saved, ["conv_id", "depth"], "left").withColumn("leaf", F.max(leaf).over(upward)).withColumn("saved", F.sum(F.coalesce("saved", F.lit(0))).over(upward))
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    above = [(F.col("depth") - 1).alias("depth"), F.col("p1").alias("d1"), F.col("p2").alias("d2")]
    children = nodes.select(*NODE, "p1", "p2").unionByName(heads.drop("first")).where("depth > 0").select(*above)
    parts = passed.select(*NODE, F.col("leaf").cast("bigint").alias("leaf"), "saved", zero.alias("child"), none.alias("first"), none.alias("n_convs"), none.alias("p1"), none.alias("p2"))
    parts = parts.unionByName(children.select(*NODE, zero.alias("leaf"), zero.alias("saved"), F.lit(1).cast("bigint").alias("child"), *[none.alias(c) for c in ("first", "n_convs", "p1", "p2")]))
    parts = parts.unionByName(nodes.select(*NODE, *[zero.alias(c) for c in ("leaf", "saved", "child")], "first", "n_convs", "p1", "p2"))
    whole = parts.groupBy(*NODE).agg(
        *[F.max(c).alias(c) for c in ("first", "n_convs", "p1", "p2")],
        F.sum("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    nothing = F.sha2(F.lit(""), 256)
    whole = whole.join(_end_digests(open_.where("last").select(*NODE, "conv_id")), NODE, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))

    ended = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing)
    one = F.lit(1).cast("bigint")
    alone = tails.select(*NODE, "p1", "p2", F.col("conv_id").alias("first"), one.alias("n_convs"), (~F.col("last")).cast("bigint").alias("n_children"), one.alias("n_leaves"), zero.alias("saved_tokens"), ended.alias("ends_sha256"), (F.col("depth") > F.col("alone_from")).alias("own"))
    linked = whole.unionByName(alone.where("not own").drop("own"))
    parents = if_small(nodes.select((F.col("depth") + 1).alias("depth"), F.col("d1").alias("p1"), F.col("d2").alias("p2"), F.col("first").alias("parent_conv_id")))
    linked = linked.join(parents, ["depth", "p1", "p2"], "left")
    return _named(linked, F.col("parent_conv_id")).unionByName(_named(alone.where("own"), F.col("first")))


def _named(nodes: DataFrame, parent: Column) -> DataFrame:
    return nodes.select(F.col("first").alias("conv_id"), "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
