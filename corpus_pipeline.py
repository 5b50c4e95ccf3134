"""The corpus pipeline: from raw documents to token files.

Each stage takes (spark, docs, tables) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's documents. ``tables`` is
the folder with the labels and benchmark tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.llm.decontamination import drop_contaminated
from candela.llm.mixing import mix_sources
from candela.llm.near_duplicates import drop_near_duplicates
from candela.llm.token_files import tokenized
from candela.llm.toxicity import drop_toxic, learn
from candela.llm.work import new_folder


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of toxicity grade 0."""
    return drop_toxic(docs, learn(docs, spark.read.parquet(f"{tables}/labels.parquet")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in the number of copies that brings the sources to their target weights."""
    return mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token files of the corpus; returns each document's place in them."""
    return tokenized(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed),
    ("token files", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = new_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
