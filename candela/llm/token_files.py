"""Token-id files: concatenated ids with Elias-Fano coded document boundaries.

A folder of token files holds documents in ascending id order. A file is

* a header: ``CANDTOK1``, bytes per id (2 or 4), documents without an id, the
  smallest document id, and the length of the ids in bytes,
* the ids of all its documents, one after another, little-endian,
* the documents' ends within them and their ids, both Elias-Fano coded.

``_files`` beside them is a Parquet table with a row per file, from which a
reader knows how many ids come before each.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer, pre_tokenizers

from candela.llm.elias_fano import EliasFano
from candela.llm.files import publish, storage
from candela.llm.work import new_folder, slices

IDS_PER_FILE = 8_000_000
KNOWN_PIECES = 250_000
_MAGIC = b"CANDTOK1"
_HEAD = struct.Struct("<8sBQqQ")


class _SpacedOut(Exception):
    """A text has blanks side by side, so it can't be encoded piece by piece."""


class _Pieces(dict):
    """The ids of pieces of text, each encoded by the tokenizer when first met.

    ``lead`` is the blank before each piece. A byte-level tokenizer takes a lone
    blank together with what follows, a lone line break by itself, and a run of
    letters as one word; so the ids of such pieces don't depend on the rest.

    At KNOWN_PIECES the table starts anew, and takes over from the last one what
    is met again. So it keeps common pieces in some 100 MB at most.
    """

    def __init__(self, encoder: PieceEncoder, lead: str):
        self.encoder, self.lead, self.older = encoder, lead, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encoded(piece)
        if len(self) >= KNOWN_PIECES:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def encoded(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _SpacedOut
        start = self.encoder.start
        if piece.isalpha():
            return self.encoder.word_ids(self.lead + piece)
        elif piece[-1] in ".,;:!?" and piece[:-1].isalpha():
            return self[piece[:-1]] + (start[piece[-1]] if len(piece) > 1 else b"")
        elif "\n" in piece and "\n\n" not in piece and len(piece.split()) == piece.count("\n") + 1:
            first, *rest = piece.split("\n")
            return self[first] + b"".join(self.encoder.line_break + start[part] for part in rest)
        return self.encoder.text_ids(self.lead + piece)


class _ByteLetters(dict):
    """Characters as the tokenizer's model spells them, by code point."""

    def __missing__(self, code: int) -> str:
        self[code] = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


class PieceEncoder:
    """Encodes whole texts with a byte-level tokenizer and remembers the ids of their pieces.

    The ids are those of the tokenizer's own call without added tokens. With
    ``special_as_text``, the strings of special tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = special_as_text
        added = [] if special_as_text else [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(added)) if added else None
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.model, self.letters = self.tokenizer.model, _ByteLetters()
        self.start, self.inner = _Pieces(self, ""), _Pieces(self, " ")
        self.line_break = self.text_ids("\n")

    def text_ids(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word_ids(self, word: str) -> bytes:
        return array(self.code, [token.id for token in self.model.tokenize(word.translate(self.letters))]).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian bytes."""
        if not text:
            return b""
        if self.special and self.special.search(text):
            return self.text_ids(text)
        first, *rest = text.split(" ")
        try:
            # One blank at the start belongs to the piece behind it.
            return (self.start[first] if first else b"") + b"".join(map(self.inner.__getitem__, rest))
        except _SpacedOut:
            return self.text_ids(text)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json)


def pack(doc_ids: list[int | None], documents: list[bytes], id_bytes: int) -> list[bytes]:
    """The parts of one token file; documents without an id come first."""
    unnamed = sum(i is None for i in doc_ids)
    named = np.array(doc_ids[unnamed:], dtype=np.int64)
    base = int(named[0]) if len(named) else 0
    ends = np.cumsum([len(d) // id_bytes for d in documents])
    head = _HEAD.pack(_MAGIC, id_bytes, unnamed, base, sum(map(len, documents)))
    return [head, *documents, EliasFano.encode(ends).to_bytes(), EliasFano.encode(named - base).to_bytes()]


def unpack(data: bytes) -> tuple[list[int | None], np.ndarray, EliasFano]:
    """Document ids, the concatenated token ids, and the documents' ends among them."""
    magic, id_bytes, unnamed, base, size = _HEAD.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a token file")
    ids = np.frombuffer(data, dtype=f"<u{id_bytes}", count=size // id_bytes, offset=_HEAD.size)
    ends, at = EliasFano.from_bytes(data, _HEAD.size + size)
    named, _ = EliasFano.from_bytes(data, at)
    return [None] * unnamed + (named.values() + base).tolist(), ids, ends


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenize whole texts and write them to ``folder``, in ascending id order.

    Every document ends with ``end_id``; a null or empty text has that alone.
    Rows that repeat an id are all written, in text order, and rows without one
    come first. Without rows there are no token files.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get(), _encoder(shared.value)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        doc_ids: list[int | None] = []
        documents: list[bytes] = []
        written = size = 0

        def flush() -> pa.RecordBatch:
            name = f"part-{task.partitionId():05d}-{written:05d}.tok"
            publish(f"{folder}/{name}", str(task.taskAttemptId()), pack(doc_ids, documents, encoder.dtype.itemsize))
            row = {"part": task.partitionId(), "number": written, "name": name, "documents": len(documents), "ids": size // encoder.dtype.itemsize}
            return pa.RecordBatch.from_pylist([row])

        for batch in slices(batches, 1):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                documents.append(encoder.encode(text.as_py() or "") + end)
                size += len(documents[-1])
                if size >= IDS_PER_FILE * encoder.dtype.itemsize:
                    yield flush()
                    doc_ids, documents, written, size = [], [], written + 1, 0
        if documents:
            yield flush()

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(run, "part bigint, number bigint, name string, documents bigint, ids bigint").write.parquet(f"{folder}/_files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a folder of token files.

    Returns doc_id, ``start`` (ids of all documents before it) and ``ids``
    (binary: its ids as little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                files, path = storage(f"{folder}/{name}")
                with files.open_input_file(path) as source:
                    doc_ids, ids, ends = unpack(source.read())
                yield from _documents(doc_ids, ids, ends.values(), start)

    # One row per file, each of which has millions of ids.
    files = spark.read.schema("part bigint, number bigint, name string, documents bigint, ids bigint").parquet(f"{folder}/_files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("name", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    return files.repartition(spark.sparkContext.defaultParallelism * 4, "name").mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def _documents(doc_ids: list[int | None], ids: np.ndarray, ends: np.ndarray, start: int) -> Iterable[pa.RecordBatch]:
    starts = np.concatenate([[0], ends[:-1]])
    at = 0
    while at < len(ends):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + (1 << 20), "right")))
        data = ids[starts[at] : ends[stop - 1]].astype("<u4")
        offsets = np.append(starts[at:stop], ends[stop - 1]) - starts[at]
        binary = pa.Array.from_buffers(pa.binary(), stop - at, [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays([pa.array(doc_ids[at:stop], pa.int64()), pa.array(starts[at:stop] + start), binary], names=["doc_id", "start", "ids"])
        at = stop


def tokenized(docs: DataFrame, tokenizer_file: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the documents' token files and return what they hold per document.

    ``start``, ``n_tokens`` (with the end id) and ``ids_crc32`` come from the files.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "tokens")
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        write_token_files(docs, folder, source.read())
    return read_token_files(spark, folder).select("doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token positions, counts and checksums of all documents, read back from token files."""
    return tokenized(spark.read.parquet(f"{tables}/documents.parquet"))
