"""Every text operator and pipeline stage on empty tables, nulls, repeated rows and clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Names that the operators use for columns of their own.
CLASHING = ["id", "n", "key", "size", "place", "copies", "rep", "component", "doc", "words", "kept", "target", "toxic", "label", "start", "ids", "m", "l", "s", "tie", "part", "rate", "before"]
# Made-up texts: an ordinary one, odd ones and a very long one.
ORDINARY = "the quick brown fox jumps over the lazy dog near the old stone bridge at noon today"
TEXTS = [ORDINARY, ORDINARY, None, "", " \n\t", "one", "\u0000 \U0001f600 é", "long " * 200_000, "a b c d e f g h i j k l"]
ROWS = [(i, t, "en" if i % 2 else None, "web" if i % 3 else None, None) for i, t in enumerate(TEXTS)]
ROWS += [ROWS[0], ROWS[7], (None, ORDINARY, None, None, 1), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    return docs.select("*", *[F.lit("x").alias(name) for name in CLASHING])


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels and benchmark items with nulls and repeated rows."""
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(0, 1, 0), (0, 1, 0), (1, None, None), (None, 1, 1), (5, 0, 1), (8, 0, 0), (99, 1, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, "a b c d e f g h"), (1, "a b c d e f g h"), (2, None), (None, ""), (3, "nowhere to be found in any of them")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(df):
    return sorted((row[0] for row in df.select("doc_id").collect()), key=lambda i: (i is None, i))


ALL_IDS = sorted((row[0] for row in ROWS), key=lambda i: (i is None, i))


def per_document(spark, tables):
    from candela.llm import near_duplicates, quality_model, quality_rules, surrogates, token_files, toxicity

    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return {
        "surrogates": lambda docs: surrogates.replace_entities(docs, b"k"),
        "near duplicates": near_duplicates.near_duplicates,
        "quality rules": quality_rules.judge_quality,
        "quality model": lambda docs: quality_model.score_quality(docs, quality_model.learn(docs, labels)),
        "unlabelled quality": lambda docs: quality_model.score_quality(docs, quality_model.learn(docs, labels.limit(0))),
        "toxicity": lambda docs: toxicity.grade_toxicity(docs, toxicity.learn(docs, labels)),
        "unlabelled toxicity": lambda docs: toxicity.grade_toxicity(docs, toxicity.learn(docs, labels.limit(0))),
        "token files": token_files.tokenized,
    }


def test_operators_return_a_row_per_document(spark, odd, empty, tables):
    for name, operator in per_document(spark, tables).items():
        assert ids(operator(odd)) == ALL_IDS, name
        assert ids(operator(empty)) == [], name


def test_pipeline_stages_keep_columns_and_clean_rows(spark, odd, empty, tables):
    from corpus_pipeline import STAGES

    kept = {}
    for name, stage in STAGES:
        out, none = stage(spark, odd, tables), stage(spark, empty, tables)
        kept[name] = ids(out)
        assert ids(none) == [] and none.columns == out.columns, name
        assert name == "token files" or out.columns == odd.columns, name
    # Of the equal texts 0 and 1 the first stays, once; rows without an id all stay.
    assert kept["near duplicates"] == [0, 2, 3, 4, 5, 6, 7, 8, None, None]
    assert kept["benchmark decontamination"] == [i for i in ALL_IDS if i != 8]
    assert kept["token files"] == ALL_IDS


def test_archives_of_no_pages_and_odd_pages(spark, tmp_path):
    from candela.llm.warc import read_records, write_archives

    pages = spark.createDataFrame([(1, None, None, "x"), (1, None, None, "x"), (None, "a\r\nb: c", "é" * 100, "y")], "page_id bigint, url string, html string, digest string")
    for number, (table, n) in enumerate([(pages, 3), (pages.limit(0), 0)]):
        folder = str(tmp_path / str(number))
        assert read_records(write_archives(table, folder), folder).count() == n


def test_chat_of_no_events_and_odd_events(spark, tmp_path):
    from candela.llm.chat import conversation_digests, format_conversations

    # Made-up events: nulls in every column, a repeated row and a message without text.
    events = [(1, 1, 1, "start", "user", None), (1, 1, 1, "start", "user", None), (1, None, 2, None, None, None), (None, 3, 1, "delta", "assistant", "hi"), (2, 1, None, "start", "assistant", "")]
    table = spark.createDataFrame(events, "conv_id bigint, seq bigint, message bigint, kind string, role string, text string")
    got = {row.conv_id: (row.n_turns, row.loss_chars) for row in conversation_digests(format_conversations(table, str(tmp_path / "a"))).collect()}
    assert got == {1: (2, 0), None: (1, 2), 2: (1, 0)}
    assert conversation_digests(format_conversations(table.limit(0), str(tmp_path / "b"))).count() == 0
