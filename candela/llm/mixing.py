"""Mixing document sources to target weights by systematic sampling.

Every source gets a target share of all words. Within a source the expected
copies per document are summed up in a fixed order, a random offset is added,
and a document is taken once for every whole number that its step crosses. The
order runs from short to long documents, so that each length is represented in
proportion.

Chance must not decide over documents that hold much of their source. The few
that hold more than a 128th are settled one by one, longest first, and the rate
of all others makes up for what rounding their copies adds or leaves out. So the
words taken come as near to the target as whole documents allow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from candela.llm.work import if_small, keep

WORD = r"[^\x20\x09-\x0D]+"
PARTS = 64
MOST_LONG = 128


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` and ``rate`` to a table with a row (no_source, source, source_size) per source.

    Sources in name order, null last, take the weights in turn and share the
    total size by them. A target stops at ``most`` times its source's size, and
    the other sources share the excess by weight.
    """
    by_name = Window.orderBy("no_source", "source")
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "no_source", "source")
    upward, onward = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    room = most * F.col("source_size")
    # If all sources with less room per weight are full, the others get ``level`` per unit of weight.
    full = F.coalesce(F.sum(room).over(upward), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - full) / F.sum("weight").over(onward)
    found = sources.withColumn("weight", weight).withColumn("level", level).withColumn("place", F.row_number().over(by_room))
    fits = F.when(room >= F.col("level") * F.col("weight"), F.struct("place", "level"))
    found = found.withColumn("final", F.min(fits).over(everything)["level"])
    target = F.coalesce(F.least(room, F.col("final") * F.col("weight")), room)
    return found.select("no_source", "source", "source_size", target.alias("target"), F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0)).alias("rate"))


def _length_class(size: Column) -> Column:
    return F.floor(F.log2(size + 1) * 16)


def _settled(rows: DataFrame, slices: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Per source: the copies of its longest documents, from the last place down, and the rate of the others."""
    source = ["no_source", "source"]
    long = slices.join(targets, source).where(F.col("length_class") > _length_class(F.col("source_size") / MOST_LONG))
    # No more than MOST_LONG documents can be this long, so few rows are left to group by source.
    key = [*source, "length_class", "part"]
    long = rows.join(if_small(keep(long.select(*key))), key)
    long = long.groupBy(*source).agg(F.sort_array(F.collect_list(F.struct("length_class", "part", "size", "id", "tie")), asc=False).alias("long"))
    found = targets.join(long, source, "left").withColumn("long", F.coalesce("long", F.expr("array()")))
    state = lambda target, size, copies: F.struct(target.cast("double").alias("target"), size.cast("double").alias("size"), copies.alias("copies"))
    rate = lambda s: F.least(F.greatest(F.coalesce(F.try_divide(s["target"], s["size"]), F.lit(0.0)), F.lit(0.0)), F.lit(float(most)))

    def settle(s: Column, doc: Column) -> Column:
        copies = F.floor(rate(s) + 0.5)
        return state(s["target"] - copies * doc["size"], s["size"] - doc["size"], F.array_append(s["copies"], copies))

    end = F.aggregate("long", state(F.col("target"), F.col("source_size"), F.expr("cast(array() as array<bigint>)")), settle)
    return found.withColumn("end", end).select(*source, "source_size", "target", F.col("end.copies").alias("long_copies"), rate(F.col("end")).alias("rate"))


def sampled_copies(docs: DataFrame, size: Column, weights: Sequence[float], most: float = 3.0, seed: int = 0, id_column: str = "doc_id", source_column: str = "source", tie: Column | None = None) -> DataFrame:
    """How often the mix takes each document.

    Returns a row per input row: ``doc`` (a struct of the input's columns),
    ``size``, ``source_size``, ``target`` and ``copies``. A null source is a
    source of its own; documents of size 0 or without an id are sampled like
    others; of an empty table nothing is returned. Equal inputs and seeds give
    equal copies; ``tie`` orders rows that share id and size.
    """
    source = F.col(source_column)
    rows = docs.select(
        F.struct("*").alias("doc"),
        source.isNull().alias("no_source"),
        F.coalesce(source, F.lit("")).alias("source"),
        F.col(id_column).alias("id"),
        (tie if tie is not None else F.lit(0)).alias("tie"),
        size.alias("size"),
    )
    # Slices of similar length, cut into parts by a hash, spread a large source over many tasks.
    slice_ = ["no_source", "source", "length_class", "part"]
    rows = rows.withColumn("length_class", _length_class(F.col("size"))).withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(PARTS)))
    sized = keep(rows.drop("doc"))
    counts = keep(sized.groupBy(*slice_).agg(F.count("*").alias("rows"), F.sum("size").alias("words")))
    per_source = counts.groupBy("no_source", "source")
    targets = _settled(sized, counts, source_targets(per_source.agg(F.sum("words").alias("source_size")), weights, most), most)
    earlier = Window.partitionBy("no_source", "source").orderBy("length_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).drop("rows", "words")
    plan = counts.join(targets.join(per_source.agg(F.sum("rows").alias("rows")), ["no_source", "source"]), ["no_source", "source"])

    place = F.col("before") + F.row_number().over(Window.partitionBy(*slice_).orderBy("size", "id", "tie"))
    offset = (F.pmod(F.xxhash64("no_source", "source", F.lit(seed)), F.lit(1_000_000_007)) / 1_000_000_007).cast("decimal(17,15)")
    rate = F.col("rate").cast("decimal(17,15)")
    passed = lambda k: F.floor(k.cast("decimal(18,0)") * rate + offset)
    placed = rows.join(plan, slice_).withColumn("place", place)
    sampled = (passed(F.col("place")) - passed(F.col("place") - 1)).cast("bigint")
    copies = F.coalesce(F.get("long_copies", (F.col("rows") - F.col("place")).cast("int")), sampled)
    return placed.select("doc", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 0, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mixed documents: each as often as ``sampled_copies`` takes it, all columns unchanged."""
    text = F.col(text_column)
    taken = sampled_copies(docs, word_count(text), weights, most, seed, id_column, source_column, F.xxhash64(text))
    return taken.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The words that a 5:2:1 mix takes from each document, next to its source's size and target."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    taken = sampled_copies(sized, F.col("words"), (5, 2, 1))
    return taken.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
