"""Aligning the tokens of two tokenizers over the same text.

Two tokenizers cut a text at different places. Where both cut, the tokens
between fall into groups that stand for each other; inside a group, tokens whose
bytes overlap are linked. How often two ids are linked in a whole corpus tells
which id of one vocabulary best renders an id of the other, for instance to
carry embeddings or distilled probabilities over.

Groups are found by pointer jumping: each token points to the one that overlaps
it and reaches farthest right, and doubling all pointers at once leads every
token to the last one of its group after a few steps, for a whole batch of
documents together.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer, pre_tokenizers

from candela.llm.token_files import PieceEncoder
from candela.llm.work import if_small, keep, slices

B_BITS = 32
_ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<bigint>"


def byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    # Together these characters' UTF-8 forms contain every byte there can be.
    chars = [*map(chr, range(0x801)), *(chr(i << 12) for i in range(1, 16)), "\U00010000", *(chr(i << 18) for i in range(1, 5))]
    letters = {}
    for char in chars:
        letters.update(zip(spell(char)[0][0], char.encode()))
    return letters


class _Side:
    """One tokenizer: ids of texts, and the bytes and decimal form of each id."""

    def __init__(self, encode, spelled: list[bytes]):
        self.encode, self.spelled = encode, spelled
        self.sizes = np.array([len(s) for s in spelled], dtype=np.int64)
        self.sizes.setflags(write=False)


def byte_level_side(tokenizer_json: str) -> _Side:
    """A byte-level tokenizer over a blank and the text; special tokens' strings are plain text."""
    encoder, letters = PieceEncoder(tokenizer_json, special_as_text=True), byte_letters()
    spelled = [b""] * encoder.tokenizer.get_vocab_size()
    for token, i in encoder.tokenizer.get_vocab().items():
        spelled[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return _Side(lambda texts: [np.frombuffer(encoder.encode(" " + t), dtype=encoder.dtype).astype(np.int64) for t in texts], spelled)


def piece_side(model: bytes) -> _Side:
    """A sentence-piece model, which puts a blank before the text itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    spelled = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces.id_to_piece(list(range(pieces.vocab_size()))))]
    return _Side(lambda texts: [np.array(ids, dtype=np.int64) for ids in pieces.encode(texts, num_threads=1)], spelled)


@lru_cache(maxsize=1)
def _sides(tokenizer_json: str, model: bytes) -> tuple[_Side, _Side]:
    return byte_level_side(tokenizer_json), piece_side(model)


@lru_cache(maxsize=1)
def _written_ids(most: int) -> list[str]:
    """All ids followed by a comma, then by a bar, then by a semicolon."""
    return [f"{i}{end}" for end in ",|;" for i in range(most)]


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For all A tokens, then all B tokens: the B token that ends their group, by pointer jumping."""
    n = len(a_ends)
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    own = np.arange(n, n + len(b_ends))
    to = np.concatenate([n + over_a, np.where(a_ends[over_b] > b_ends, over_b, own)])
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to - n
        to = farther


def _aligned(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Per document: counts, the digest of its groups, and its distinct linked id pairs with their number."""
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _sides(*shared.value)
        for batch in slices(batches, 1):
            yield _align_batch(batch.column(0), [t or "" for t in batch.column(1).to_pylist()], a, b)

    return docs.mapInArrow(run, _ALIGNED)


def _align_batch(doc_ids: pa.Array, texts: list[str], a: _Side, b: _Side) -> pa.RecordBatch:
    a_ids, b_ids, none = a.encode(texts), b.encode(texts), np.zeros(0, dtype=np.int64)
    for i, text in enumerate(texts):
        whole = b" " + text.encode()
        if not text or any(b"".join(map(side.spelled.__getitem__, ids[i].tolist())) != whole for side, ids in ((a, a_ids), (b, b_ids))):
            a_ids[i] = b_ids[i] = none
    a_at, b_at = (np.cumsum([0, *map(len, ids)]) for ids in (a_ids, b_ids))
    a_all, b_all = np.concatenate(a_ids), np.concatenate(b_ids)
    a_size, b_size = a.sizes[a_all], b.sizes[b_all]
    a_ends, b_ends = np.cumsum(a_size), np.cumsum(b_size)
    group = last_of_group(a_ends, b_ends)

    # Each A token is linked with the B tokens from the one over its first byte to the one over its last.
    first, last = np.searchsorted(b_ends, a_ends - a_size, "right"), np.searchsorted(b_ends, a_ends)
    links = last - first + 1
    linked_b = np.repeat(first - np.cumsum(links) + links, links) + np.arange(links.sum())
    pairs = np.repeat(a_all, links) << B_BITS | b_all[linked_b]
    link_at = np.concatenate([[0], np.cumsum(links)])[a_at]

    # The groups' text: ids in order, with what separates each from the next.
    order = np.argsort(np.concatenate([group[: len(a_all)] * 2, group[len(a_all) :] * 2 + 1]), kind="stable")
    ids, is_b, group = np.concatenate([a_all, b_all])[order], order >= len(a_all), group[order]
    new_group, new_side = np.append(group[1:] != group[:-1], len(ids) > 0), np.append(is_b[1:] != is_b[:-1], False)
    most = max(len(a.spelled), len(b.spelled))
    written, parts = _written_ids(most), ids + most * np.where(new_group, 2, new_side)[: len(ids)]

    digests, distinct, times, n_groups = [], [], [], []
    for i in range(len(texts)):
        start, end = a_at[i] + b_at[i], a_at[i + 1] + b_at[i + 1]
        digests.append(hashlib.sha256("".join(map(written.__getitem__, parts[start:end].tolist()))[:-1].encode()).hexdigest() if end > start else "")
        values, counts = np.unique(pairs[link_at[i] : link_at[i + 1]], return_counts=True)
        distinct.append(values)
        times.append(counts)
        n_groups.append(int((np.diff(group[start:end]) != 0).sum()) + 1 if end > start else 0)
    ends = pa.array(np.cumsum([0, *map(len, distinct)]), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(v), pa.int64())) for v in (distinct, times)]
    counted = [pa.array(v, pa.int64()) for v in (np.diff(a_at), np.diff(b_at), n_groups, np.diff(link_at))]
    return pa.RecordBatch.from_arrays([doc_ids, *counted, pa.array(digests), *lists], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


def align_tokens(docs: DataFrame, tokenizer_json: str, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how well in view of all of them.

    Returns a row per input row: the id, the numbers of tokens ``n_a`` and
    ``n_b``, of groups and of links, ``n_best`` (links to the A id that the B id
    is linked with most often in the corpus, ties included), ``count_sum`` (over
    the links, how often the corpus links the same two ids) and
    ``groups_sha256``, a digest of the groups' ids.

    Null and empty texts, and texts that the tokens of either tokenizer don't
    give back exactly, have no tokens: zeros and an empty digest. Repeated rows
    count as often as they occur. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    aligned = keep(_aligned(rows, tokenizer_json, model).withColumn("row", F.monotonically_increasing_id()))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    # A B id has at most as many pairs as the other vocabulary has ids.
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << B_BITS) - 1)))
    counts = keep(counts.select("pair", "count", (F.col("count") == most).alias("best")))
    sums = links.join(if_small(counts), "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    found = aligned.drop("pairs", "times").join(sums, "row", "left")
    zero = F.lit(0).cast("bigint")
    return found.select(F.col("doc_id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a sentence-piece tokenizer over all documents."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return align_tokens(spark.read.parquet(f"{tables}/documents.parquet"), a.read(), b.read())
