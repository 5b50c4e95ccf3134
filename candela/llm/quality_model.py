"""A text-quality score from a generalised additive model with pairwise interactions.

The score is the sum of one lookup table per feature and one per chosen pair of
features, each read at the feature's bin. Boosting fits the tables in turn, over
and over: every step adds a small tree of a few leaves to one table. Scoring
whole batches takes one table read and addition per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from candela.llm.text_hash import text_bytes, words
from candela.llm.work import slices

SAMPLE_ROWS = 20_000
BINS = 64
COARSE = 4
ROUNDS = 150
PAIRS = 6
RATE = 0.15
RIDGE = 5.0
ACCEPTED = 0.7
_KINDS = ("[A-Z]", "[a-z]", "[0-9]", "[!]", "[|]", "[#*$%&<>]", "[.,;:?]", "[\\n]")


def _byte_kinds() -> np.ndarray:
    import re

    return np.array([[bool(re.match(kind, chr(b))) for b in range(256)] for kind in _KINDS], dtype=np.uint8)


def text_features(column: pa.Array) -> np.ndarray:
    """A row of numbers per text; texts without words are all zero."""
    data, offsets = text_bytes(column)
    hashes, at = words(data, offsets)
    n = np.diff(at)
    size = np.maximum(np.diff(offsets), 1)
    out = np.zeros((len(column), len(_KINDS) + 4))
    filled = np.flatnonzero(np.diff(offsets) > 0)
    for i, kind in enumerate(_byte_kinds()):
        out[filled, i] = np.add.reduceat(kind[data], offsets[filled], dtype=np.int64) if len(filled) else 0
    out[:, : len(_KINDS)] /= size[:, None]
    same = np.append(False, hashes[1:] == hashes[:-1]) if len(hashes) else np.zeros(0, dtype=bool)
    rows = np.repeat(np.arange(len(column)), n)
    out[:, -4] = np.log1p(n)
    out[:, -3] = size / np.maximum(n, 1)
    out[:, -2] = np.bincount(rows, same, minlength=len(column)) / np.maximum(n, 1)
    out[:, -1] = [len(np.unique(hashes[a:b])) / max(b - a, 1) for a, b in zip(at[:-1], at[1:])]
    out[n == 0] = 0
    return out


class Model(NamedTuple):
    """Bin edges per feature, a table per feature, and tables for pairs of features in coarse bins."""

    edges: list[np.ndarray]
    bias: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], "right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(bins), self.bias)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for i, j, table in self.pairs:
            total += table[bins[:, i] // COARSE, bins[:, j] // COARSE]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + RIDGE)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + RIDGE)


def _step(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree over the bins of one feature, as a table: greedy splits into a few leaves."""
    parts = [(0, len(gradient))]
    g, w = (np.append(0, np.cumsum(x)) for x in (gradient, weight))
    for _ in range(leaves - 1):
        best = (1e-9, 0, 0)
        for p, (a, b) in enumerate(parts):
            cuts = np.arange(a + 1, b)
            if len(cuts):
                gains = _gain(g[cuts] - g[a], w[cuts] - w[a]) + _gain(g[b] - g[cuts], w[b] - w[cuts]) - _gain(g[b] - g[a], w[b] - w[a])
                best = max(best, (float(gains.max()), p, int(cuts[gains.argmax()])))
        if not best[2]:
            break
        a, b = parts.pop(best[1])
        parts += [(a, best[2]), (best[2], b)]
    table = np.zeros(len(gradient))
    for a, b in parts:
        table[a:b] = _leaf(g[b] - g[a], w[b] - w[a])
    return table


def _pair_step(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of both features at once into four leaves: its gain and table."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    corner = lambda x: (x[1:-1, 1:-1], x[1:-1, -1:] - x[1:-1, 1:-1], x[-1:, 1:-1] - x[1:-1, 1:-1], x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1])
    gains = sum(_gain(a, b) for a, b in zip(corner(g), corner(w)))
    i, j = (int(k) for k in np.unravel_index(gains.argmax(), gains.shape))
    values = [_leaf(a[i, j], b[i, j]) for a, b in zip(np.broadcast_arrays(*corner(g)), np.broadcast_arrays(*corner(w)))]
    table = np.empty_like(gradient, dtype=float)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = values
    return float(gains[i, j]), table


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> Model:
    """Boost the feature tables in turn, then those of the pairs that explain most of the rest."""
    edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in features.T]
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3))
    model = Model(edges, float(np.log(share / (1 - share))), [np.zeros(BINS) for _ in edges], [])
    bins = model.bins(features)
    total = np.full(len(labels), model.bias)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = RATE * _step(*(np.bincount(bins[:, i], x, minlength=BINS) for x in slopes()))
            table += step
            total += step[bins[:, i]]
    width = -(-BINS // COARSE)
    cell = lambda i, j: bins[:, i] // COARSE * width + bins[:, j] // COARSE
    grid = lambda at: [np.bincount(at, x, minlength=width * width).reshape(width, width) for x in slopes()]
    ranked = sorted(combinations(range(len(edges)), 2), key=lambda p: -_pair_step(*grid(cell(*p)))[0])
    model.pairs.extend((i, j, np.zeros((width, width))) for i, j in ranked[:pairs])
    for _ in range(rounds // 3):
        for i, j, table in model.pairs:
            at = cell(i, j)
            step = RATE * _pair_step(*grid(at))[1]
            table += step
            total += step.ravel()[at]
    return model


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit the model on at most ``sample_rows`` labelled documents, drawn by a hash of their ids.

    Only the texts' own features enter. Without labelled rows every text scores 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            features = pa.array(list(text_features(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), features], names=["id", "label", "features"])

    labels = labels.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("int").alias("label"))
    sample = labels.where("id is not null and label is not null").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).join(F.broadcast(sample), "id")
    table = rows.select("id", "text", "label").mapInArrow(run, "id bigint, label int, features array<double>").toArrow().sort_by("id")
    if not table.num_rows:
        return Model([], 0.0, [], [])
    return fit(np.stack(table["features"].to_numpy()), (table["label"].to_numpy() > 0).astype(float))


def score_quality(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts: the id, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7).

    One row per input row; null and empty texts are scored like texts without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            features = text_features(batch.column(1))
            score = shared.value.score(features) if shared.value.edges else np.full(len(features), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= ACCEPTED).astype(np.int32))], names=["id", "score", "predicted"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id bigint, score double, predicted int").withColumnRenamed("id", id_column)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the ids is held out from learning."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_quality(docs, learn(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
