"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

One weight per feature is shared by all thresholds between neighbouring grades:
P(grade > k) = sigmoid(w.x - t_k). Features are a text's words and the starts of
its words, hashed; a start also recognizes inflections that the labelled texts
don't show. Labels say only whether a text is toxic, so the grades of toxic
training texts come from how densely they use the features that set toxic texts
apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from candela.llm.text_hash import text_bytes, words
from candela.llm.work import keep, slices

BUCKET_BITS = 20
WORD_STARTS = (4, 6)
FEATURES = 4000
CLEAR = 2.5
#: Shrunken weights understate the odds of texts with few toxic words.
EXCEEDED = 0.3
GRADES = 3
SAMPLE_ROWS = 16_000


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket) of every word and word start, and the number of words per row."""
    data, offsets = text_bytes(column)
    found, counts = [], np.zeros(len(column), dtype=np.int64)
    for kind, first_bytes in enumerate((None, *WORD_STARTS)):
        hashes, at = words(data, offsets, first_bytes)
        counts = np.diff(at)
        # Equal bytes hash alike whatever they were cut from, so each kind takes other bits.
        found.append((hashes >> np.uint64(3 + 13 * kind)) & np.uint64((1 << BUCKET_BITS) - 1))
    rows = np.repeat(np.arange(len(column)), counts)
    return np.tile(rows, len(found)), np.concatenate(found).astype(np.int64), counts


def _counted(rows: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = np.unique(rows << BUCKET_BITS | buckets, return_counts=True)
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1), counts


class Model(NamedTuple):
    """Weights by bucket, and rising thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, column: pa.Array) -> np.ndarray:
        """Per row the probabilities that its grade exceeds 0, 1, ..."""
        rows, buckets, _ = text_features(column)
        used = self.weights[buckets] != 0
        rows, buckets, counts = _counted(rows[used], buckets[used])
        eta = np.bincount(rows, self.weights[buckets] * np.log2(1 + counts), minlength=len(column))
        return _sigmoid(eta[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int, levels: int = GRADES, steps: int = 400, penalty: float = 5e-4) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and thresholds, by Adam on the whole sample."""
    n = len(grades)
    weights = np.zeros(width)
    share = np.array([(grades > k).mean() for k in range(levels)]).clip(1e-6, 1 - 1e-6)
    first = -np.log(share / (1 - share))
    theta = np.append(first[:1], np.log(np.maximum(np.diff(first), 1e-3)))
    moments = [np.zeros(width + levels), np.zeros(width + levels)]
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.append(theta[:1], np.exp(theta[1:])))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        eta = np.bincount(rows, weights[columns] * values, minlength=n)
        upper, lower = _sigmoid(edges[grades + 1] - eta), _sigmoid(edges[grades] - eta)
        chance = np.maximum(upper - lower, 1e-12)
        by_eta = upper + lower - 1
        by_threshold = np.zeros(levels)
        for k in range(levels):
            at_upper, at_lower = grades == k, grades == k + 1
            by_threshold[k] = (upper * (1 - upper) / chance)[at_upper].sum() - (lower * (1 - lower) / chance)[at_lower].sum()
        tail = np.cumsum(by_threshold[::-1])[::-1]
        by_theta = np.append(tail[:1], tail[1:] * np.exp(theta[1:]))
        gradient = np.concatenate([np.bincount(columns, by_eta[rows] * values, minlength=width), by_theta]) / n
        gradient[:width] -= penalty * weights
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        weights += move[:width]
        theta += move[width:]
    return weights, np.cumsum(np.append(theta[:1], np.exp(theta[1:])))


def _sampled_features(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """Per sampled document: id, toxic, n_words, and its feature buckets with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            rows, buckets, n_words = text_features(batch.column(1))
            rows, buckets, counts = _counted(rows, buckets)
            ends = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (buckets, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n_words), *lists], names=["id", "toxic", "n_words", "buckets", "counts"])

    sample = labels.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    rows = docs.join(F.broadcast(sample), "id").select("id", "text", "toxic")
    return rows.mapInArrow(run, "id bigint, toxic int, n_words bigint, buckets array<int>, counts array<int>")


def _only(sample: DataFrame, chosen: np.ndarray) -> DataFrame:
    """The sample with the chosen buckets alone, numbered by their place among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, buckets, counts = batch.column(3).offsets.to_numpy(), *(batch.column(i).flatten().to_numpy() for i in (3, 4))
            ends = ends - ends[0]
            place = np.minimum(np.searchsorted(chosen, buckets), len(chosen) - 1)
            used = chosen[place] == buckets
            ends = pa.array(np.append(0, np.cumsum(used))[ends], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x[used].astype(np.int32))) for x in (place, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists], names=batch.schema.names)

    return sample.mapInArrow(run, sample.schema)


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit the model on at most ``sample_rows`` labelled documents, drawn by a hash of their ids.

    Rows without an id or label are left out. Without toxic examples every text
    gets grade 0.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    labels = labels.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("int").alias("toxic"))
    sample = keep(_sampled_features(docs, labels.where("id is not null and toxic is not null").dropDuplicates(["id"]), sample_rows))
    width = 1 << BUCKET_BITS
    n, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("toxic") > 0)).first()
    if not n_toxic:
        return Model(np.zeros(width, dtype=np.float32), np.full(GRADES, np.inf))

    # Features that toxic texts favour most clearly.
    seen = sample.select(F.explode("buckets").alias("bucket"), (F.col("toxic") > 0).alias("toxic")).groupBy("bucket")
    seen = seen.agg((F.count_if("toxic") + 0.5).alias("with"), (F.count_if(~F.col("toxic")) + 0.5).alias("without"))
    odds = F.log(F.col("with") / (n_toxic + 1)) - F.log(F.col("without") / (n - n_toxic + 1))
    clear = F.col("odds") / F.sqrt(1 / F.col("with") + 1 / F.col("without"))
    seen = seen.where("with + without >= 4").withColumn("odds", odds).withColumn("clear", clear).where(F.col("clear") > CLEAR)
    rows = sorted(tuple(row) for row in seen.orderBy(F.desc("clear"), "bucket").limit(FEATURES).select("bucket", "odds", "clear").collect())
    if not rows:
        return Model(np.zeros(width, dtype=np.float32), np.full(GRADES, np.inf))
    chosen, odds, clear = (np.array(x) for x in zip(*rows))

    table = _only(sample, chosen).toArrow().sort_by("id").combine_chunks()
    toxic = table["toxic"].to_numpy() > 0
    n_words = np.maximum(table["n_words"].to_numpy(), 1)
    lists = [table[c].combine_chunks() for c in ("buckets", "counts")]
    rows = np.repeat(np.arange(len(toxic)), np.diff(lists[0].offsets.to_numpy()))
    columns, counts = (x.flatten().to_numpy() for x in lists)

    telling = (odds > np.log(8)) & (clear > 3)
    density = np.bincount(rows, counts * telling[columns], minlength=len(toxic)) / n_words
    cuts = np.quantile(density[toxic], np.arange(1, GRADES) / GRADES)
    grades = np.where(toxic, 1 + np.searchsorted(cuts, density), 0)

    fitted, thresholds = fit_grades(rows, columns, np.log2(1 + counts), grades, len(chosen))
    weights = np.zeros(width, dtype=np.float32)
    weights[chosen] = fitted
    return Model(weights, thresholds)


def _scored(docs: DataFrame, model: Model, text: int, schema, answer: Callable) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield answer(batch, shared.value.above(batch.column(text)))

    return docs.mapInArrow(run, schema)


def grade_toxicity(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts.

    Returns a row per input row: the id, ``severity`` (the expected grade, from 0
    to 3), ``grade`` (how many grades the text exceeds with a probability of
    0.3 or more) and ``toxic`` (grade 1 or more). Null and empty texts are scored as
    texts without features.
    """

    def answer(batch: pa.RecordBatch, above: np.ndarray) -> pa.RecordBatch:
        grade = (above >= EXCEEDED).sum(axis=1)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(above.sum(axis=1)), pa.array(grade, pa.int32()), pa.array(grade > 0)], names=["id", "severity", "grade", "toxic"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return _scored(rows, model, 1, "id bigint, severity double, grade int, toxic boolean", answer).withColumnRenamed("id", id_column)


def drop_toxic(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The documents of grade 0, rows and columns unchanged."""
    return _scored(docs, model, docs.columns.index(text_column), docs.schema, lambda batch, above: batch.filter(pa.array((above < EXCEEDED).all(axis=1))))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity grades of all documents, learnt from the labels table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return grade_toxicity(docs, learn(docs, spark.read.parquet(f"{tables}/labels.parquet")))
