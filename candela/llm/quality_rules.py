"""Quality rules with thresholds that adapt to each language and source.

Fixed rules reject texts that are too short or repeat themselves. For the other
measures no fixed cutoff suits all languages and sources, so each group's limits
follow from its own quantiles, blended with its language's by a weight that rises
smoothly with the group's size. They come from mergeable sketches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from candela.llm.work import if_small, keep

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5
#: Rows at which a group's own quantiles weigh as much as those of the larger group around it.
EVEN_ROWS = 200
SKETCH_K = 4096
#: Measures with the least spread that counts as such.
ADAPTIVE = {"symbols_per_word": 0.05, "marks_per_word": 0.05, "chars_per_word": 0.25}
SPREADS = 6


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also inside functions of array elements."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _covered(windows: Column) -> Column:
    """Words in windows that occur twice or more, given every window's hash in order."""

    def repeated(pairs: Column) -> Column:
        same = lambda pair, k: F.coalesce(F.get(pairs, k)["hash"] == pair["hash"], F.lit(False))
        marked = F.transform(pairs, lambda pair, k: F.when((same(pair, k - 1) & (k > 0)) | same(pair, k + 1), pair["place"]))
        return F.sort_array(F.filter(marked, lambda place: place.isNotNull()))

    def total(places: Column) -> Column:
        steps = F.transform(places, lambda place, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - place, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    pairs = F.sort_array(F.transform(windows, lambda hash_, place: F.struct(hash_.alias("hash"), place.alias("place"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_bound(_bound(pairs, repeated), total))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a five-word window found at least twice in the text."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(WINDOW)]))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_bound(_bound(hashes, windows), _covered))


def measures(text: Column) -> Column:
    """A struct of the text's counts."""
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    by_words = _bound(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    return F.struct(
        by_words.alias("words"),
        without(r"[\x20\x09-\x0D]+").alias("word_chars"),
        (F.length(text) - without(r"[#*$%&|<>]")).alias("n_symbols"),
        (F.length(text) - without(r"[!?.,;:]")).alias("n_marks"),
        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
    )


def group_limits(measured: DataFrame) -> DataFrame:
    """The range of each adaptive measure by (lang, source).

    A range reaches SPREADS quartile distances beyond the quartiles. Of n rows, a
    group's own quartiles weigh n / (n + EVEN_ROWS) and its language's the rest;
    a language's are blended with those of all rows in the same way.
    """
    sketches = [F.kll_sketch_agg_double(c, F.lit(SKETCH_K)).alias(c) for c in ADAPTIVE]
    merged = [F.kll_merge_agg_double(c).alias(c) for c in ADAPTIVE]
    groups = keep(measured.groupBy("lang", "source").agg(F.count("*").alias("rows"), *sketches))
    languages = groups.groupBy("lang").agg(F.sum("rows").alias("rows"), *merged)
    everything = groups.agg(F.count("*").alias("groups"), *merged)
    packed = lambda df, name: df.select(*[c for c in ("lang", "rows") if c in df.columns], F.struct(*ADAPTIVE).alias(name))
    languages = packed(languages, "of_lang").select(F.col("lang").alias("l"), F.col("rows").alias("lang_rows"), "of_lang")
    found = groups.select("lang", "source", "rows", F.struct(*ADAPTIVE).alias("own")).join(languages, F.col("lang").eqNullSafe(F.col("l")))
    found = found.crossJoin(F.broadcast(packed(everything, "of_all")))
    own, of_lang = (F.col(rows) / (F.col(rows) + EVEN_ROWS) for rows in ("rows", "lang_rows"))

    def quantile(name: str, rank: float) -> Column:
        of = lambda group: F.kll_sketch_get_quantile_double(F.col(group)[name], F.lit(rank))
        return own * of("own") + (1 - own) * (of_lang * of("of_lang") + (1 - of_lang) * of("of_all"))

    limits = []
    for name, least in ADAPTIVE.items():
        low, high = (quantile(name, rank) for rank in (0.25, 0.75))
        reach = SPREADS * F.greatest(high - low, F.lit(least))
        limits += [(low - reach).alias(f"{name}_from"), (high + reach).alias(f"{name}_to")]
    return found.select("lang", "source", *limits)


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Measure whole texts and apply the fixed and the adaptive rules.

    Returns a row per input row: the id, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than
    10 words, or over a fifth of them repeated) and ``kept``. Null texts count as
    empty and fail. Null languages and sources are groups of their own.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(source_column).alias("source"), measures(text).alias("m"))
    long_ = lambda name: F.col(f"m.{name}").cast("bigint")
    n_words, repeated = long_("words.n"), long_("words.repeated")
    rows = rows.select("id", "lang", "source", n_words.alias("n_words"), *[long_(c).alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines", "n_marks")], repeated.alias("n_repeat_words"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    rows = rows.withColumns({"base_failed": failed, "symbols_per_word": per_word("n_symbols"), "marks_per_word": per_word("n_marks"), "chars_per_word": per_word("word_chars")})
    rows = keep(rows)
    limits = keep(group_limits(rows.where("not base_failed"))).withColumnsRenamed({"lang": "l", "source": "s"})
    joined = rows.join(if_small(limits), F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    within = F.lit(True)
    for name in ADAPTIVE:
        within = within & F.col(name).between(F.col(f"{name}_from"), F.col(f"{name}_to"))
    kept = ~F.col("base_failed") & F.coalesce(within, F.lit(False))
    return joined.select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and verdicts for all documents."""
    return judge_quality(spark.read.parquet(f"{tables}/documents.parquet"))
