"""The batch enrichment job: named dataset in, enriched table out, load summary logged.

``run_enrichment_job`` is the whole service request as one Spark job: resolve
a dataset name against an ordered list of storage roots, add the indicator
columns per ticker (or over the whole table when it has no ticker column),
write the stored table in ``replace``/``append``/``fail`` mode, and report a
load summary. Submit ``candela/plans/job.py`` with the package zipped into
``--py-files`` to run it as an application.
"""

from __future__ import annotations

import argparse
import logging
import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from candela.operators.enrich import enrich
from candela.operators.reports import load_summary
from candela.operators.user_series import SeriesIndicator, add_series_indicators
from candela.sinks.tables import write_folder, write_jdbc
from candela.sources.bars import POS, read_dataset
from candela.specs import DEFAULT_SPECS, INDICATOR_PREFIX, KINDS

log = logging.getLogger(__name__)

DEFAULT_TABLE = "crma_ta"
REQUIRED = ("Ticker", "TradingDate", "Open", "High", "Low", "Close", "Volume")


def check_inputs(df: DataFrame, specs=DEFAULT_SPECS, dataset: str = "") -> list[str]:
    """Warn for every required column that is absent and the indicators it disables."""
    missing = [c for c in REQUIRED if c not in df.columns]
    for c in missing:
        users = sorted({s.indicator for s in specs if c in s.inputs and s.indicator in KINDS})
        if c == "Ticker":
            log.warning("%s: no Ticker column; the whole table is one series", dataset)
        elif c == "TradingDate":
            log.warning("%s: no TradingDate column; series follow file order", dataset)
        else:
            log.warning("%s: column %s absent; disables %s", dataset, c, ", ".join(users) or "nothing")
    return missing


def enrich_bars(df: DataFrame, specs=DEFAULT_SPECS, key: str = "Ticker", time_col: str = "TradingDate", **kw) -> DataFrame:
    """Default enrichment of a bar table, choosing series and order from its columns."""
    k = key if key in df.columns else None
    order = (time_col,) if time_col in df.columns else ()
    return enrich(df, specs, key=k, order=order, **kw)


def summarize_load(bars: DataFrame, enriched: DataFrame, key: str = "Ticker") -> dict:
    """Rows, date range, distinct tickers and indicator column count of a load.

    Enrichment keeps one row per non-NULL-key input row, so the figures come
    from a pruned scan of the input instead of the enriched rows.
    """
    k = key if key in bars.columns else None
    rows = bars.where(F.col(k).isNotNull()) if k else bars
    n_ind = sum(c.startswith(INDICATOR_PREFIX) for c in enriched.columns)
    return load_summary(rows, k, indicator_columns=n_ind).first().asDict()


def run_enrichment_job(
    spark: SparkSession,
    dataset: str,
    roots: list[str],
    table_path: str | None = None,
    mode: str = "replace",
    specs=DEFAULT_SPECS,
    jdbc_url: str | None = None,
    jdbc_table: str = DEFAULT_TABLE,
    jdbc_properties: dict | None = None,
    series_indicators: tuple[SeriesIndicator, ...] = (),
) -> dict:
    """Enrich a named dataset and store it; returns a status with the load summary.

    The table is a Parquet folder at ``table_path``, or, with ``jdbc_url``, the
    database table ``jdbc_table``. Columns of ``series_indicators``, the user's
    own, follow those of ``specs``; they need a dataset with tickers and dates.
    """
    if (table_path is None) == (jdbc_url is None):
        raise ValueError("give exactly one of table_path and jdbc_url")
    bars = read_dataset(spark, dataset, roots)
    check_inputs(bars.drop(POS), specs, dataset)
    if series_indicators:
        own = [i.column for i in series_indicators]
        enriched = enrich_bars(add_series_indicators(bars, list(series_indicators)), specs)
        enriched = enriched.select(*[c for c in enriched.columns if c not in own], *own)
    else:
        enriched = enrich_bars(bars, specs)
    target = table_path or f"{jdbc_url} {jdbc_table}"
    try:
        if jdbc_url:
            write_jdbc(_jdbc_ready(enriched), jdbc_url, jdbc_table, mode, jdbc_properties)
        else:
            write_folder(enriched, table_path, mode)
    except Exception as e:
        log.error("writing %s failed: %s", target, e)
        raise
    summary = summarize_load(bars, enriched)
    log.info("stored %s (%s): %s rows", target, mode, f"{summary['rows']:,}")
    if summary.get("min_date") is not None:
        log.info("date range %s to %s", summary["min_date"], summary["max_date"])
    if "tickers" in summary:
        log.info("distinct tickers %s", summary["tickers"])
    log.info("indicator columns %s", summary["indicator_columns"])
    return {"status": "success", "message": "indicators added and stored", "table": target, **summary}


def _jdbc_ready(df: DataFrame) -> DataFrame:
    """Shape rows for a database table.

    Struct columns are spread into ``parent_field`` columns, and NaN is stored
    as NULL, since several databases refuse NaN and NaN already counts as
    missing here.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            cols += [F.col(f"{f.name}.{c.name}").alias(f"{f.name}_{c.name}") for c in f.dataType.fields]
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description="Enrich a bar dataset with indicators and store it.")
    ap.add_argument("dataset")
    ap.add_argument("--root", action="append", required=True, help="storage root; repeat in lookup order")
    ap.add_argument("--table", help="folder of the stored table")
    ap.add_argument("--jdbc-url", help="store in this database instead of a folder")
    ap.add_argument("--jdbc-table", default=DEFAULT_TABLE)
    ap.add_argument("--mode", default="replace", choices=["replace", "append", "fail"])
    args = ap.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("candela-enrich").getOrCreate()
    print(
        run_enrichment_job(
            spark, args.dataset, args.root, args.table, args.mode, jdbc_url=args.jdbc_url, jdbc_table=args.jdbc_table
        )
    )


def table_root(spark: SparkSession, name: str) -> str:
    """Folder for a stored table under the session's warehouse location."""
    wh = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(wh.replace("file:", "") if wh.startswith("file:") else wh, "candela", name)


if __name__ == "__main__":
    main()
