"""Similarity join of documents on word shingles with a token-group matrix.

Similar documents are put into groups, and a matrix stores which shingles occur
in a group at all. A document can only be similar to a member of a group if the
group holds enough of its shingles, so most groups are never opened for it. The
join is exact: no similar pair is lost to a sketch or a sample.

Shingles have one order everywhere, that of their hashes. Two sets that share t
shingles share at least s of the first |x| - t + s of each, so bounds are taken
on these first ones, a quarter of a set at the usual thresholds.

Groups of copies stay cheap. Equal sets are one node from the start; an opened
group is compared through a few of its members at a time, and what is linked
already is not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from candela.llm.near_duplicates import components
from candela.llm.text_hash import distinct, mix, shingles, text_bytes, words
from candela.llm.work import if_small, keep, slices

PARTS = 32
HOT_SHARE = 10_000


def first_ones(n: int, percent: int) -> int:
    """How many of a set's ``n`` shingles, in the common order, the bound looks at."""
    return n - (percent * n + 99) // 100 + 1 + n // 24


def _first_ones(n: Column, percent: int) -> Column:
    return n - F.floor((percent * n + 99) / 100) + _some(n)


def _some(n: Column) -> Column:
    """How many of its first shingles a set shares at least with a similar one."""
    return 1 + F.floor(n / 24)


def _node(own: np.ndarray) -> int:
    """A 64-bit fingerprint of a set."""
    return int(mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)) if len(own) else 0


def _sets(batch: pa.RecordBatch, k: int) -> list[np.ndarray]:
    values, at = shingles(*words(*text_bytes(batch.column(1))), k)
    return [distinct(values[a:b]) for a, b in zip(at, at[1:])]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays).view(np.int64)))


def _nodes(docs: DataFrame, k: int) -> DataFrame:
    """Per row: id, the size of its set, and the set's fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            sets = _sets(batch, k)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(_node, sets), pa.int64())], names=["id", "n", "node"])

    return docs.mapInArrow(run, "id bigint, n bigint, node bigint")


def _firsts(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """A row per set and shingle among its first ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            sets = [own for own in _sets(batch, k) if len(own)]
            if sets:
                firsts = [own[: first_ones(len(own), percent)] for own in sets]
                nodes = np.repeat(np.array(list(map(_node, sets)), dtype=np.int64), list(map(len, firsts)))
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate(firsts).view(np.int64))], names=["node", "shingle"])

    return docs.mapInArrow(run, "node bigint, shingle bigint")


def _shingle_sets(docs: DataFrame, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            sets = _sets(batch, k)
            yield pa.RecordBatch.from_arrays([pa.array(map(_node, sets), pa.int64()), _lists(sets)], names=["node", "shingles"])

    return docs.mapInArrow(run, "node bigint, shingles array<bigint>")


def _alone(tokens: DataFrame) -> DataFrame:
    """Per node: how many of its shingles in ``tokens`` no other node has."""
    owners = tokens.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("other"))
    return owners.where("node = other").groupBy("node").agg(F.count("*").alias("alone"))


def _candidates(docs: DataFrame, nodes: DataFrame, k: int, percent: int) -> DataFrame:
    """Sets that share enough shingles with others to be similar to one: node, n, shared, shingles."""
    firsts = _alone(_firsts(docs, k, percent))
    left = nodes.join(firsts, "node", "left").where(_first_ones(F.col("n"), percent) - F.coalesce("alone", F.lit(0)) >= _some(F.col("n"))).drop("alone")
    left = keep(left)
    texts = docs.join(if_small(left.select("id")), "id", "left_semi")
    sets = keep(_shingle_sets(texts, k).join(if_small(left.select("node", "n")), "node"))
    alone = _alone(sets.select("node", F.explode("shingles").alias("shingle")))
    shared = sets.join(alone, "node", "left").withColumn("shared", F.col("n") - F.coalesce("alone", F.lit(0))).drop("alone")
    return keep(shared.where(100 * F.col("shared") >= percent * F.col("n")))


def _rare(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The rarest shingles of each set, and the group that it belongs to.

    A set must share one of its ``n - t + 1`` rarest shingles with any set that
    shares ``t`` with it, and ``t`` grows with the other set's size; ``reach`` is
    the largest size for which a shingle is among them. Shingles that no other
    set has are the rarest and are left out.

    A group is named by a shingle that is about as common as most of a set's
    shingles are. So copies of one text, however many, fall into a few groups,
    and texts that merely share a common passage stay apart.
    """
    held = sets.select("node", "n", F.explode("shingles").alias("shingle"))
    common = keep(held.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1"))
    own = held.join(if_small(common), "shingle").groupBy("node", "n").agg(F.sort_array(F.collect_set(F.struct("sets", "shingle"))).alias("own"))
    own = keep(own)
    typical = F.floor(F.log2(F.element_at("own", F.floor(F.size("own") / 2).cast("int") + 1)["sets"]))
    home = own.withColumn("typical", typical).select("node", F.array_min(F.transform(F.filter("own", lambda s: F.floor(F.log2(s["sets"])) == F.col("typical")), lambda s: s["shingle"])).alias("group"))
    before = F.col("n") - F.size("own") + F.col("at")
    rare = own.select("node", "n", "own", F.posexplode(F.slice("own", F.lit(1), _first_ones(F.col("n"), percent).cast("int"))).alias("at", "s"))
    reach = F.floor((100 * F.col("n") - (100 + percent) * before) / percent + 1e-6)
    rare = rare.select("node", "n", F.col("s.shingle").alias("shingle"), reach.alias("reach"))
    return rare.where(100 * F.col("reach") >= percent * F.col("n")), keep(home)


def _visits(rare: DataFrame, labelled: DataFrame) -> DataFrame:
    """The components that each set has to be compared with: smaller ones that hold one of its rarest shingles.

    The matrix tells which shingles occur in which component, and for sets of
    which sizes that counts.
    """
    sizes = keep(labelled.groupBy("component").agg(F.count("*").alias("members")))
    held = keep(rare.join(labelled.select("node", "component").join(if_small(sizes), "component"), "node"))
    matrix = held.groupBy("shingle", F.col("component").alias("group"), F.col("members").alias("others"))
    matrix = keep(matrix.agg(F.min("n").alias("least"), F.max("reach").alias("most")))
    # A shingle that one component alone has leads to no other.
    several = matrix.groupBy("shingle").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b").select("shingle")
    found = held.join(matrix.join(if_small(keep(several)), "shingle"), "shingle")
    smaller = F.struct("others", "group") < F.struct("members", "component")
    return found.where(smaller & F.expr("least <= reach and n <= most")).select("node", "group").distinct()


def _split(rows: DataFrame, hot: DataFrame, part: Column) -> DataFrame:
    """Deal the rows of hot groups out to parts; other groups have one."""
    return rows.join(F.broadcast(hot), "group", "left").withColumn("part", F.when(F.col("hot"), part).otherwise(F.array(F.lit(0)))).drop("hot").withColumn("part", F.explode("part"))


def _linked(sets: DataFrame, percent: int) -> DataFrame:
    """Sets with the component, named by its smallest member, that links put them in."""
    rare, home = _rare(sets, percent)
    facts = keep(sets.select("node", "n", "shared", (1 - F.col("shared") / F.col("n")).alias("apart")).distinct())
    # Most links lie within groups. What these leave apart is then compared across components.
    labels = _opened(home, home, facts, facts.select("node", F.col("node").alias("component")), sets, percent, 2)
    found = labels.select("node", F.col("component").alias("group"))
    return _opened(_visits(rare, labels), found, facts, labels, sets, percent)


def _opened(visits: DataFrame, home: DataFrame, facts: DataFrame, labels: DataFrame, sets: DataFrame, percent: int, rounds: int | None = None) -> DataFrame:
    """Compare the visitors of groups with their members, and merge the components of similar ones.

    Every visitor meets every member that is not in its component by then,
    unless ``rounds`` ends this earlier.
    """
    labelled = facts.join(labels, "node")
    visits, members = (keep(rows.join(labelled, "node")) for rows in (visits, home))
    compared_at_once = 1
    while rounds != 0:
        # A group is done when it and its visitors are one component, or when all its members have been compared.
        both = visits.select("group", "component").unionByName(members.select("group", "component"))
        open_ = both.groupBy("group").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("rows")).where("a != b").drop("a", "b")
        open_ = keep(open_.join(members.select("group").distinct(), "group", "left_semi"))
        total = open_.agg(F.sum("rows")).first()[0]
        if not total:
            return labels
        visits = keep(visits.join(open_, "group", "left_semi"))
        members = keep(members.join(open_, "group", "left_semi"))
        # The members that share most of their shingles stand nearest to the others.
        lot = F.pmod(F.xxhash64("node"), F.lit(compared_at_once)).alias("lot")
        central = F.min(F.struct("apart", "node", "n", "shared", "component")).alias("p")
        pivots = keep(members.groupBy("group", lot).agg(central).select("group", F.col("p.node").alias("pivot"), F.col("p.n").alias("m"), F.col("p.shared").alias("other_shared"), F.col("p.component").alias("other")))
        # At most HOT_SHARE groups hold more than that part of all rows.
        hot = open_.where(F.col("rows") * HOT_SHARE > total).where(f"rows > {PARTS}").select("group", F.lit(True).alias("hot"))
        visiting = _split(visits, hot, F.array(F.pmod(F.xxhash64("node"), F.lit(PARTS)).cast("int")))
        visited = _split(pivots, hot, F.array(*[F.lit(i) for i in range(PARTS)]))
        # What two sets have in common, both share with someone.
        possible = (100 + percent) * F.least("shared", "other_shared") >= percent * (F.col("n") + F.col("m"))
        pairs = visiting.join(visited, ["group", "part"]).where((F.col("component") != F.col("other")) & possible)
        pairs = keep(pairs.select("node", "pivot", F.least("component", "other").alias("a"), F.greatest("component", "other").alias("b")).distinct())
        x = sets.select("node", "n", "shingles")
        y = sets.select(F.col("node").alias("pivot"), F.col("n").alias("m"), F.col("shingles").alias("others"))
        both = F.size(F.array_intersect("shingles", "others"))
        found = pairs.join(x, "node").join(y, "pivot").where((100 + percent) * both >= percent * (F.col("n") + F.col("m")))
        merged = components(found.select("a", "b"))
        if not merged.isEmpty():
            moved = if_small(merged.select(F.col("node").alias("component"), F.col("component").alias("now")))
            rename = lambda rows: rows.join(moved, "component", "left").withColumn("component", F.coalesce("now", "component")).drop("now")
            labels = keep(rename(labels).select("node", "component"))
            visits, members = rename(visits), rename(members)
        members = members.join(pivots.select("group", F.col("pivot").alias("node")), ["group", "node"], "left_anti")
        compared_at_once *= 64
        rounds = rounds and rounds - 1
    return labels


def jaccard_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Join documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns a row per input row: the id, ``n_shingles`` (its set's size) and
    ``component_id`` (the smallest id that links reach, its own included). Ids
    are integers.

    A text shorter than a shingle counts as one shingle; null texts and texts
    without words have none and are linked with nothing. Rows that share an id
    are compared each by its own text. Rows without an id are linked with nothing
    and have no component. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    rows = keep(_nodes(docs, words_per_shingle))
    nodes = keep(rows.where("n > 0 and id is not null").groupBy("node", "n").agg(F.min("id").alias("id")))
    linked = _linked(_candidates(docs, nodes, words_per_shingle, percent), percent)
    labelled = nodes.join(linked, "node", "left").select("node", "id", F.coalesce("component", "node").alias("component"))
    least = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    labelled = labelled.join(least, "component").select("node", "component_id")
    found = rows.join(labelled, "node", "left")
    component = F.when(F.col("id").isNotNull(), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")))
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"))


def document_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """Components of similar documents in the documents table, on five-word shingles at a similarity of 0.8."""
    return jaccard_groups(spark.read.parquet(f"{tables}/documents.parquet"))
