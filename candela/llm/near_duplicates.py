"""Near-duplicate documents by circulant MinHash, confirmed on whole shingle sets.

One permutation scatters a document's shingles over a ring, a second one,
shifted by one place per coordinate, gives the whole signature: the values that
one shingle contributes to all coordinates lie side by side in memory. Banded
signatures propose pairs, exact set sizes confirm them, and linked documents
form groups that the smallest id represents.

Work per group of copies stays bounded. Documents with equal sets are one class
from the start. Inside a bucket of the index, classes are compared with a few
pivots at a time instead of with each other, and a pair is only formed when exact
upper bounds on its intersection still allow the required similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from candela.llm.text_hash import distinct, mix, shingles, text_bytes, words
from candela.llm.work import if_small, keep, slices

RING = 1 << 20
MISS = 1e-6
BAND_ROWS = 5
GROUP_BITS = 7


def band_count(percent: int) -> int:
    """Bands needed so that a pair at the threshold is overlooked once in a million."""
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** BAND_ROWS)))


@lru_cache(maxsize=2)
def _permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.Generator(np.random.PCG64(7))
    scatter, values = (draw.permutation(RING).astype(np.uint32) for _ in range(2))
    ring = np.concatenate([values, values[:coordinates]])
    return scatter, np.lib.stride_tricks.sliding_window_view(ring, coordinates)


def signature(shingle_set: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash: per coordinate the least value of the shifted permutation."""
    scatter, shifted = _permutations(coordinates)
    places = scatter[(shingle_set & np.uint64(RING - 1)).astype(np.int64)]
    least = np.full(coordinates, RING, dtype=np.uint32)
    for i in range(0, len(places), 1024):
        np.minimum(least, shifted[places[i : i + 1024]].min(axis=0), out=least)
    return least


def _sets(batch: pa.RecordBatch, k: int) -> Iterator[np.ndarray]:
    values, at = shingles(*words(*text_bytes(batch.column(1))), k)
    for i in range(batch.num_rows):
        yield distinct(values[at[i] : at[i + 1]])


def _signatures(docs: DataFrame, k: int, bands: int) -> DataFrame:
    """Per row: id, set size n, a 128-bit fingerprint of the set, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_no = np.arange(1, bands + 1, dtype=np.uint64)
        weights = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)
        for batch in slices(batches, 1):
            n, f1, f2, keys = [], [], [], []
            for own in _sets(batch, k):
                n.append(len(own))
                f1.append(own.sum(dtype=np.uint64))
                f2.append(mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                if len(own):
                    rows = signature(own, bands * BAND_ROWS).reshape(bands, BAND_ROWS).astype(np.uint64)
                    keys.append(mix(mix((rows + np.uint64(1)) * weights).sum(axis=1, dtype=np.uint64) + band_no).view(np.int64))
            ends = np.concatenate([[0], np.cumsum(np.where(np.array(n) > 0, bands, 0))])
            flat = np.concatenate(keys) if keys else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n, pa.int64()),
                    pa.array(np.array(f1, dtype=np.uint64).view(np.int64)),
                    pa.array(np.array(f2, dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                ],
                names=["id", "n", "f1", "f2", "keys"],
            )

    return docs.mapInArrow(run, "id bigint, n bigint, f1 bigint, f2 bigint, keys array<bigint>")


def _shingle_sets(docs: DataFrame, k: int) -> DataFrame:
    """Per row: id, its distinct shingles, and how many of them fall in each of 128 hash groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            sets = [own.view(np.int64) for own in _sets(batch, k)]
            groups = [np.bincount(own.view(np.uint64) >> np.uint64(64 - GROUP_BITS), minlength=1 << GROUP_BITS) for own in sets]
            lists = []
            for arrays, kind in ((sets, pa.int64()), (groups, pa.int32())):
                ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])])
                lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays), kind)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["id", "shingles", "groups"])

    return docs.mapInArrow(run, "id bigint, shingles array<bigint>, groups array<int>")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): each linked node with its smallest member.

    Alternates two steps that hang every node's neighbours on the smallest of
    them, until the links are stars. Returns (node, component), without nodes
    that are their own component.
    """
    links = keep(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi != lo").distinct())
    if links.isEmpty():
        return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    state = None
    while True:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("m"))
        large = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        pairs = F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))
        small = large.join(least, "hi").select(F.inline(pairs)).where("hi != lo").distinct()
        links = keep(small)
        now = links.agg(F.count("*"), F.expr("sum(cast(xxhash64(hi, lo) as decimal(38, 0)))")).first()
        if now == state or not now[0]:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        state = now


def _possible(percent: int, x_shared: Column, x_n: Column, y_shared: Column, y_n: Column) -> Column:
    """Whether two sets can reach the similarity, given how many shingles each shares with anyone."""
    return (100 + percent) * F.least(x_shared, y_shared) >= percent * (x_n + y_n)


def _overlapping(percent: int, x_groups: Column, x_n: Column, y_groups: Column, y_n: Column) -> Column:
    """Whether two sets can reach the similarity, given how their shingles spread over hash groups."""
    most = F.aggregate(F.zip_with(x_groups, y_groups, lambda x, y: F.least(x, y)), F.lit(0), lambda a, b: a + b)
    return (100 + percent) * most >= percent * (x_n + y_n)


def _links(classes: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """(node, component) for all classes that are linked with a smaller one."""
    spark = docs.sparkSession
    exploded = classes.select("rep", "n", F.explode("keys").alias("key"))
    shared = keep(exploded.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key"))
    members = keep(exploded.join(if_small(shared), "key"))
    candidates = keep(members.select("rep", "n").distinct())

    wanted = if_small(candidates.select(F.col("rep").alias("id")).distinct())
    sets = keep(_shingle_sets(docs.join(wanted, "id", "left_semi"), k).join(candidates, F.expr("id = rep and size(shingles) = n")).select("id", "n", "shingles", "groups"))
    # A shingle that one candidate alone has can't be part of any intersection.
    alone = sets.select("id", F.explode("shingles").alias("s")).groupBy("s").agg(F.min("id").alias("rep"), F.count("*").alias("c"))
    alone = alone.where("c = 1").groupBy("rep").agg(F.count("*").alias("own"))
    sharing = keep(candidates.join(alone, "rep", "left").select("rep", (F.col("n") - F.coalesce("own", F.lit(0))).alias("shared")))
    open_ = members.join(sharing, "rep").where(100 * F.col("shared") >= percent * F.col("n")).withColumn("component", F.col("rep"))
    labels = spark.createDataFrame([], "node bigint, component bigint")
    facts = ["rep", "n", "shared", "component"]
    pivots_per_key = 1
    while True:
        # Only buckets that still hold several components can add a link.
        several = open_.groupBy("key").agg(F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 != c2").select("key")
        open_ = keep(open_.join(several, "key", "left_semi"))
        if open_.isEmpty():
            return labels
        # The members that share most of their shingles stand nearest to the others.
        lot = F.pmod(F.xxhash64("rep"), F.lit(pivots_per_key)).alias("lot")
        central = F.struct((-F.col("shared") / F.col("n")).alias("apart"), *facts)
        pivots = keep(open_.groupBy("key", lot).agg(F.min(central).alias("p")).select("key", "p.*"))
        m, p = open_, pivots.select("key", *[F.col(c).alias(f"p_{c}") for c in facts])
        near = (F.col("component") != F.col("p_component")) & _possible(percent, F.col("shared"), F.col("n"), F.col("p_shared"), F.col("p_n"))
        if pivots_per_key > 1:
            # The first round settles most buckets; what is left gets the closer look.
            m = m.join(sets.select(F.col("id").alias("rep"), "groups"), "rep")
            p = p.join(sets.select(F.col("id").alias("p_rep"), F.col("groups").alias("p_groups")), "p_rep")
            near = near & _overlapping(percent, F.col("groups"), F.col("n"), F.col("p_groups"), F.col("p_n"))
        pairs = m.join(p, "key").where(near)
        pairs = keep(pairs.select(F.greatest("rep", "p_rep").alias("x"), F.least("rep", "p_rep").alias("y"), F.least("component", "p_component").alias("a"), F.greatest("component", "p_component").alias("b")).distinct())
        x = sets.select(F.col("id").alias("x"), F.col("n").alias("xn"), F.col("shingles").alias("xs"))
        y = sets.select(F.col("id").alias("y"), F.col("n").alias("yn"), F.col("shingles").alias("ys"))
        both = F.size(F.array_intersect("xs", "ys"))
        found = pairs.join(x, "x").join(y, "y").where((100 + percent) * both >= percent * (F.col("xn") + F.col("yn")))
        merged = components(found.select("a", "b"))
        if not merged.isEmpty():
            moved = merged.select(F.col("node").alias("component"), F.col("component").alias("now"))
            renamed = labels.join(moved, "component", "left").select("node", F.coalesce("now", "component").alias("component"))
            labels = keep(renamed.unionByName(merged))
            open_ = open_.join(moved, "component", "left").withColumn("component", F.coalesce("now", "component")).drop("now")
        # A pivot has been held against its whole bucket.
        open_ = open_.join(pivots.select("key", "rep"), ["key", "rep"], "left_anti")
        pivots_per_key *= 64


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns a row per input row: the id, ``n_shingles`` (its set's size),
    ``component_id`` (the smallest id that links reach, its own included) and
    ``kept`` (whether it is that one). Ids are integers.

    A text shorter than a shingle counts as one shingle; null texts and texts
    without words have none and are linked with nothing. Rows that share an id
    count as one document. Rows without an id are kept, in no component. Other
    columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    rows = keep(_signatures(docs, words_per_shingle, band_count(percent)))
    same = ["n", "f1", "f2"]
    classes = keep(rows.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("rep"), F.first("keys").alias("keys")))
    links = _links(classes, docs.where("id is not null"), words_per_shingle, percent)
    labelled = classes.select(*same, "rep").join(links, F.col("rep") == F.col("node"), "left")
    labelled = labelled.select(*same, F.coalesce("component", "rep").alias("component"))
    found = rows.select("id", *same).join(labelled, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents without all but one, that with the smallest id, of each near-duplicate group.

    Columns and rows stay as they are; of rows that repeat an id one remains.
    Rows without an id stay.
    """
    found = keep(near_duplicates(docs, id_column, text_column, words_per_shingle, percent))
    dropped = keep(found.where(~F.col("kept")).select(id_column).distinct())
    rest = docs.join(if_small(dropped), id_column, "left_anti").select(docs.columns)
    repeated = keep(found.where(F.col("kept") & F.col(id_column).isNotNull()).groupBy(id_column).count().where("count > 1").select(id_column))
    if repeated.isEmpty():
        return rest
    repeated = if_small(repeated)
    once = rest.join(repeated, id_column, "left_semi").dropDuplicates([id_column])
    return rest.join(repeated, id_column, "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the documents table on three-word shingles at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), words_per_shingle=3, percent=85)
