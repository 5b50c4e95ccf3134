"""Enrichment jobs and variants over the bar tables.

Each ``(spark, sf_dir)`` function runs one job against the tables in
``sf_dir`` and returns its result as a DataFrame. Jobs that store a table
write it under the session's warehouse folder and return what was stored.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from candela.operators.cleaning import latest_versions, resample
from candela.operators.enrich import enrich
from candela.operators.sequence import BAR
from candela.plans.job import DEFAULT_TABLE, enrich_bars, run_enrichment_job, table_root
from candela.operators.user_series import AdaptiveAverage, SeriesIndicator
from candela.sinks.tables import TableExists, make_folder, write_folder
from candela.sources.bars import POS, DatasetNotFound, read_bars, table_path
from candela.specs import DEFAULT_SPECS, load_spec_set

log = logging.getLogger(__name__)

KEY, TIME = "Ticker", "TradingDate"


def stored_table_path(spark: SparkSession, query: str, fresh: bool = False) -> str:
    """Where a job stores its table; ``fresh`` gives a new folder per run."""
    base = table_root(spark, query)
    if fresh:
        base = f"{base}/run-{uuid.uuid4().hex[:12]}"
    return f"{base}/{DEFAULT_TABLE}"


def _job(spark, sf_dir, dataset, query, mode="replace"):
    path = stored_table_path(spark, query)
    run_enrichment_job(spark, dataset, [sf_dir], path, mode)
    return spark.read.parquet(path)


def enrich_job_daily(spark, sf_dir):
    """Replace the stored table with the enriched daily bars."""
    return _job(spark, sf_dir, "daily_bars", "enrich_job_daily")


def enrich_job_intraday(spark, sf_dir):
    """The job over one-second bars; a dominant ticker is chunked like any other."""
    return _job(spark, sf_dir, "second_bars", "enrich_job_intraday")


def enrich_job_single_series(spark, sf_dir):
    """The job over an index without a ticker column: one long series."""
    return _job(spark, sf_dir, "index_levels", "enrich_job_single_series")


def enrich_job_no_volume(spark, sf_dir):
    """The job over currency bars without Volume: volume indicators are NULL."""
    return _job(spark, sf_dir, "fx_bars", "enrich_job_no_volume")


def enrich_job_append(spark, sf_dir):
    """Two appending runs into a table that did not exist before the first."""
    path = stored_table_path(spark, "enrich_job_append", fresh=True)
    for _ in range(2):
        run_enrichment_job(spark, "daily_bars", [sf_dir], path, "append")
    return spark.read.parquet(path)


def enrich_job_fail_if_exists(spark, sf_dir):
    """A replacing run, then a run in fail mode that must refuse and change nothing."""
    path = stored_table_path(spark, "enrich_job_fail_if_exists", fresh=True)
    run_enrichment_job(spark, "daily_bars", [sf_dir], path, "replace")
    try:
        run_enrichment_job(spark, "daily_bars", [sf_dir], path, "fail")
        raise AssertionError("fail mode wrote over an existing table")
    except TableExists as e:
        log.warning("second run refused as expected: %s", e)
    return spark.read.parquet(path)


def enrich_job_second_root(spark, sf_dir):
    """The job on a dataset that only the second storage root holds.

    A second run asks for a dataset that neither root holds; it must end with a
    not-found error and leave the stored table as it is.
    """
    path = stored_table_path(spark, "enrich_job_second_root", fresh=True)
    roots = [path.rsplit("/", 1)[0] + "/uploads", sf_dir]
    make_folder(spark, roots[0])
    run_enrichment_job(spark, "daily_bars", roots, path)
    try:
        run_enrichment_job(spark, "bars_in_neither_root", roots, path)
        raise AssertionError("a dataset that no root holds was found")
    except DatasetNotFound as e:
        log.warning("second run refused as expected: %s", e)
    return spark.read.parquet(path)


ADAPTIVE_AVERAGE = SeriesIndicator("user_kama_10", ("Close",), AdaptiveAverage, warmup=30)


def enrich_job_user_indicator(spark, sf_dir):
    """The job with a user's adaptive average, empty for tickers with missing closes."""
    path = stored_table_path(spark, "enrich_job_user_indicator")
    run_enrichment_job(spark, "daily_bars", [sf_dir], path, series_indicators=(ADAPTIVE_AVERAGE,))
    return spark.read.parquet(path)


def write_enriched_folder(spark, sf_dir):
    """Write enriched daily bars as a Parquet folder (replacing it) and read it back."""
    bars = read_bars(spark, table_path(sf_dir, "daily_bars"))
    path = stored_table_path(spark, "write_enriched_folder").replace(DEFAULT_TABLE, "enriched_daily")
    write_folder(enrich_bars(bars), path, "replace")
    return spark.read.parquet(path)


def _daily(spark, sf_dir) -> DataFrame:
    return read_bars(spark, table_path(sf_dir, "daily_bars"))


def select_tickers(bars: DataFrame, tickers) -> DataFrame:
    """Rows of the requested tickers, matched as exact strings.

    A Python list becomes an IN filter that reaches the Parquet scan; a
    DataFrame of tickers (one column ``Ticker``) becomes a semi-join, for lists
    too long to inline.
    """
    if isinstance(tickers, DataFrame):
        return bars.join(tickers.select(KEY).distinct(), KEY, "left_semi")
    return bars.where(F.col(KEY).isin(list(tickers)))


def enrich_selected_tickers(spark, sf_dir, tickers=("BSGON",)):
    """Enrich only the requested tickers; values equal a full-table run.

    Series are independent, so filtering before enrichment gives the same
    values as filtering after it.
    """
    return enrich_bars(select_tickers(_daily(spark, sf_dir), tickers))


def enrich_since_date(spark, sf_dir, since="2026-07-01"):
    """Rows on or after a cut-off day, with indicators from each full history."""
    out = enrich_bars(_daily(spark, sf_dir))
    return out.where(F.col(TIME) >= F.lit(since).cast("date"))


def enrich_in_file_order(spark, sf_dir):
    """Series taken in file order, ignoring TradingDate, as the original service does."""
    return enrich(_daily(spark, sf_dir), DEFAULT_SPECS, key=KEY, order=())


def _spec_set(spark, sf_dir, name):
    return load_spec_set(spark.read.parquet(table_path(sf_dir, "indicator_specs")), name)


def enrich_configured(spark, sf_dir, spec_set="swing"):
    """Daily bars with a named spec set from the indicator_specs table."""
    return enrich(_daily(spark, sf_dir), _spec_set(spark, sf_dir, spec_set))


def enrich_chained_specs(spark, sf_dir):
    """A spec set whose later specs read, and overwrite, earlier outputs."""
    return enrich(_daily(spark, sf_dir), _spec_set(spark, sf_dir, "chained"))


def custom_indicator(spark, sf_dir):
    """User-defined moving averages from the custom spec set."""
    return enrich(_daily(spark, sf_dir), _spec_set(spark, sf_dir, "custom"))


def indicator_failure_isolation(spark, sf_dir):
    """Faulty specs blank only their own outputs; everything else is computed."""
    return enrich(_daily(spark, sf_dir), _spec_set(spark, sf_dir, "faulty"))


RECURSIVE = tuple(s for s in DEFAULT_SPECS if s.indicator in ("rsi", "macd", "atr"))


def momentum_recurrences_intraday(spark, sf_dir):
    """RSI, MACD and ATR over one-second bars, with bar numbers."""
    bars = read_bars(spark, table_path(sf_dir, "second_bars"))
    cols = [KEY, TIME, "High", "Low", "Close", POS]
    out = enrich(bars.select(*cols), RECURSIVE, keep_bar_no=True)
    codes = [code for s in RECURSIVE for _, code in s.outputs()]
    return out.select(KEY, TIME, BAR, *codes)


def current_second_bars(spark, sf_dir) -> DataFrame:
    return latest_versions(read_bars(spark, table_path(sf_dir, "second_bars")))


def enrich_minute_resampled(spark, sf_dir):
    """One-minute bars from the current one-second versions, then the default indicators."""
    minutes = resample(current_second_bars(spark, sf_dir), "minute")
    return enrich(minutes, DEFAULT_SPECS)

