"""Finding benchmark items inside documents by size-partitioned MinHash containment.

A short item inside a long document has a tiny Jaccard similarity with it, so
both sides are partitioned by size. The range of shingle hashes is cut into
bins, the more the longer the document and the shorter the items, and each bin
is represented by its least hash. The number of bins per shingle is such that
an item that is contained to the required share leaves one of its own shingles
as a bin's minimum but for one case in a million. These minima are looked up
among the items' shingles, and what they find is confirmed by counting the
item's shingles in the document's whole set.

An item with fewer words than a shingle is one shingle of its own length, which is
looked up among all of a document's shingles of that length.

The items are read in blocks of bounded size, so each pass over the documents
sends a bounded index to the tasks, however many items there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from candela.llm.text_hash import distinct, shingles, text_bytes, words
from candela.llm.work import keep, slices

MISS = 1e-6
BLOCK_CHARACTERS = 20_000_000
_FILTER_BITS = 20


class SizeClass(NamedTuple):
    """Items of similar size: the shingles a bin may hold, and the items' shingles with their owners."""

    per_bin: float
    shingles: np.ndarray
    owners: np.ndarray
    present: np.ndarray


def shingles_per_bin(shared: int) -> float:
    """The most shingles per bin at which one of ``shared`` shingles is almost surely a minimum."""
    needed = 1 - MISS ** (1 / shared)
    low, high = 1e-9, 64.0
    for _ in range(60):
        middle = math.sqrt(low * high)
        low, high = (middle, high) if -math.expm1(-middle) / middle >= needed else (low, middle)
    return low


def _size_class(per_bin: float, values: np.ndarray, owners: np.ndarray) -> SizeClass:
    order = np.argsort(values, kind="stable")
    present = np.zeros(1 << _FILTER_BITS, dtype=bool)
    present[(values >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
    return SizeClass(per_bin, values[order], owners[order], present)


class ItemIndex:
    """The shingle sets of one block of benchmark items."""

    def __init__(self, item_ids: list, texts: list[str], k: int, percent: int):
        hashes, starts = words(*text_bytes(pa.array(texts, pa.string())))
        values, at = shingles(hashes, starts, k)
        counts = np.diff(starts)
        self.item_ids, self.k, self.percent = item_ids, k, percent
        self.sets = [distinct(values[at[i] : at[i + 1]]) for i in range(len(texts))]
        by_size: dict[int, list[int]] = {}
        for i, own in enumerate(self.sets):
            if counts[i] >= k:
                by_size.setdefault(len(own).bit_length(), []).append(i)
        self.classes = []
        for bits, items in by_size.items():
            own = np.concatenate([self.sets[i] for i in items])
            owners = np.repeat(items, [len(self.sets[i]) for i in items])
            self.classes.append(_size_class(shingles_per_bin(math.ceil((1 << bits - 1) * percent / 100)), own, owners))
        #: Items of fewer than k words, by their number of words.
        self.short: dict[int, SizeClass] = {}
        for n in np.unique(counts[(counts > 0) & (counts < k)]).tolist():
            values, at = shingles(hashes, starts, n)
            owners = np.flatnonzero(counts == n)
            self.short[n] = _size_class(1.0, values[at[owners]], owners)

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, item, shared shingles) for every item contained in a row's text."""
        hashes, starts = words(*text_bytes(column))
        values, at = shingles(hashes, starts, self.k)
        if not len(values):
            return
        for n, part in self.short.items():
            yield from self._search_short(part, *shingles(hashes, starts, n))
        for a, b in zip(at[:-1], at[1:]):
            values[a:b].sort()
        rows = np.repeat(np.arange(len(column)), np.diff(at))
        changes = np.append(True, rows[1:] != rows[:-1])
        sizes = np.maximum(np.diff(at), 1)
        found = set()
        for part in self.classes:
            bits = np.clip(np.ceil(np.log2(sizes / part.per_bin)), 1, 63).astype(np.uint64)
            bins = values >> (np.uint64(64) - bits)[rows]
            least = np.flatnonzero(changes | np.append(True, bins[1:] != bins[:-1]))
            least = least[part.present[(values[least] >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)]]
            first, last = (np.searchsorted(part.shingles, values[least], side) for side in ("left", "right"))
            for i in np.flatnonzero(last > first):
                found.update((int(rows[least[i]]), int(owner)) for owner in part.owners[first[i] : last[i]])
        for row, item in sorted(found):
            text, own = values[at[row] : at[row + 1]], self.sets[item]
            shared = int((text[np.minimum(np.searchsorted(text, own), len(text) - 1)] == own).sum())
            if 100 * shared >= self.percent * len(own):
                yield row, item, shared

    @staticmethod
    def _search_short(part: SizeClass, values: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
        places = np.flatnonzero(part.present[(values >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        first, last = (np.searchsorted(part.shingles, values[places], side) for side in ("left", "right"))
        rows = np.searchsorted(at, places, "right") - 1
        hits = np.stack([rows, first, last], axis=1)[last > first]
        for row, a, b in np.unique(hits, axis=0).tolist():
            for owner in part.owners[a:b].tolist():
                yield row, owner, 1


def _blocks(items: DataFrame, id_column: str, text_column: str, k: int, percent: int) -> Iterator[ItemIndex]:
    items = keep(items.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARACTERS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield ItemIndex([row[0] for row in rows], [row[1] for row in rows], k, percent)


def _searched(docs: DataFrame, index: ItemIndex, text: int, schema, answer: Callable) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield answer(batch, shared.value, list(shared.value.search(batch.column(text))))

    return docs.mapInArrow(run, schema)


def benchmark_matches(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text", words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Every document with each benchmark item that it contains.

    An item is contained if at least ``percent`` of its distinct word shingles
    occur anywhere in the document. Returns doc_id, item_id, ``shared`` and
    ``item_shingles``. An item shorter than a shingle is contained where its
    words stand in a row; null and wordless texts match nothing. Rows that repeat
    are searched each for itself, and null ids are returned as they are.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id bigint, item_id bigint, shared bigint, item_shingles bigint"

    def matches(batch: pa.RecordBatch, index: ItemIndex, found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        ids = batch.column(0).take(pa.array([row for row, _, _ in found], pa.int64()))
        columns = [[index.item_ids[i] for _, i, _ in found], [n for _, _, n in found], [len(index.sets[i]) for _, i, _ in found]]
        return pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", "item_id", "shared", "item_shingles"])

    result = docs.sparkSession.createDataFrame([], schema)
    for index in _blocks(items, item_id_column, item_text_column, words_per_shingle, percent):
        result = result.unionByName(_searched(docs, index, 1, schema, matches))
    return result


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text", item_text_column: str = "text", words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents that contain no benchmark item, rows and columns unchanged."""

    def clean(batch: pa.RecordBatch, index: ItemIndex, found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        mask = np.ones(batch.num_rows, dtype=bool)
        mask[[row for row, _, _ in found]] = False
        return batch.filter(pa.array(mask))

    items = items.select(F.lit(0).alias("id"), F.col(item_text_column).alias("text"))
    for index in _blocks(items, "id", "text", words_per_shingle, percent):
        docs = _searched(docs, index, docs.columns.index(text_column), docs.schema, clean)
    return docs


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items contained in each document of the documents table."""
    return benchmark_matches(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
