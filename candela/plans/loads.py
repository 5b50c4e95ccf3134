"""The scheduled batch job: one calendar month of bars a run, appended to a stored table.

The table has one folder per load, published by a rename, so readers see a load
as a whole or not at all. Beside the table lie the states of its series after each
load (``operators.onwards``), from which the next run goes on.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from candela.operators.onwards import enrich_onwards
from candela.operators.reports import load_summary
from candela.sinks.tables import folder_names, write_folder
from candela.specs import DEFAULT_CODES, DEFAULT_SPECS

log = logging.getLogger(__name__)

KEY, TIME = "Ticker", "TradingDate"
LOAD = "load_month"


def months(bars: DataFrame) -> list[date]:
    """First days of the calendar months that have bars, in order."""
    found = bars.select(F.trunc(TIME, "month").alias("month")).distinct().orderBy("month").collect()
    return [row.month for row in found]


def of_month(bars: DataFrame, month: date) -> DataFrame:
    """A month's bars, by a range that reaches the scan as a filter."""
    start = F.lit(month)
    return bars.where((F.col(TIME) >= start) & (F.col(TIME) < F.add_months(start, 1)))


def append_load(bars: DataFrame, table: str, month: date, specs=DEFAULT_SPECS, replace: bool = False) -> dict:
    """Append the enriched bars of one month to ``table``; returns the load's summary.

    Loads come in order: a month before the last stored one is refused. A month
    that is stored already stays as it is, so a run can be repeated at any time;
    with ``replace`` it is computed anew from the state before it, and the months
    after it need the same (``correct_loads``).
    """
    spark = bars.sparkSession
    name = f"{LOAD}={month:%Y-%m-01}"
    stored = folder_names(spark, table)
    if name in stored and not replace:
        rows = spark.read.parquet(f"{table}/{name}")
        log.info("%s is stored already", name)
    else:
        if name not in stored and stored and name < stored[-1]:
            raise ValueError(f"{name} comes before {stored[-1]}, which is stored")
        before = [load for load in stored if load < name]
        states = spark.read.parquet(f"{table}_states/{before[-1]}") if before else None
        rows, after = enrich_onwards(bars, states, specs)
        # States first: a stored load always has the states that the next one needs.
        write_folder(after, f"{table}_states/{name}")
        write_folder(rows, f"{table}/{name}")
    summary = load_summary(rows, KEY, indicator_columns=len([c for c in DEFAULT_CODES if c in rows.columns])).first().asDict()
    log.info("%s: %s", name, summary)
    return summary


def correct_loads(bars: DataFrame, table: str, since: date, specs=DEFAULT_SPECS) -> None:
    """Compute the stored months from ``since`` on anew, after late or corrected bars.

    ``bars`` is the whole bar table; only its months from ``since`` on are read.
    Earlier months are neither read nor written. Each month is replaced as a whole.
    """
    for name in folder_names(bars.sparkSession, table):
        month = date.fromisoformat(name.split("=")[1])
        if month >= since.replace(day=1):
            append_load(of_month(bars, month), table, month, specs, replace=True)


def read_loads(spark: SparkSession, table: str) -> DataFrame:
    """The stored rows of all loads: the bars' columns, the load's month, then the indicators."""
    rows = spark.read.parquet(table).withColumn(LOAD, F.col(LOAD).cast("date"))
    codes = [c for c in rows.columns if c in DEFAULT_CODES]
    return rows.select(*[c for c in rows.columns if c not in codes and c != LOAD], LOAD, *codes)
