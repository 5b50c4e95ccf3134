"""Enrichment that goes on from where an earlier run ended.

A scheduled job gets its bars in loads. Indicators reach back: trailing windows by
some bars, running totals and exponential averages to the first bar ever. Instead
of reading the whole history again, each run leaves one state per series:

* ``bars``: how many bars the series has so far;
* ``tail``: the input columns of its last bars, as many as the windows reach back;
* ``totals``: the running totals;
* ``averages``: the exponential averages with their gaps and observation counts.

The next run starts from these, so its cost follows the load and not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from candela.operators.enrich import STATE, context_bars, enrich
from candela.operators.sequence import BAR, DEFAULT_CHUNK_ROWS, NROWS
from candela.session import materialize
from candela.sources.bars import POS
from candela.specs import DEFAULT_SPECS


def enrich_onwards(
    bars: DataFrame,
    states: DataFrame | None = None,
    specs=DEFAULT_SPECS,
    key: str = "Ticker",
    order: tuple[str, ...] = ("TradingDate",),
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Enrich a load of bars that follow all earlier ones; returns its rows and the states after it.

    ``states`` is what the run before returned, with the same ``specs``; None
    starts anew. Write them before the next run, so that plans don't grow from run to
    run. Series without a bar in this load keep their state. Rows without
    a key are dropped. Specs that read other specs' outputs are refused.
    """
    specs = tuple(specs)
    reach = context_bars(bars.drop(POS), specs)
    inputs = sorted({c for s in specs for c in s.inputs if c in bars.columns})
    earlier = None if states is None else states.join(bars.select(key).distinct(), key, "left_semi")
    rows = materialize(enrich(bars, specs, key, order, keep_bar_no=True, chunk_rows=chunk_rows, earlier=earlier, keep_state=True))
    last = rows.where(F.col(NROWS) - F.col(BAR) < reach).groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(BAR, *inputs))).alias("_last"), F.max_by(STATE, BAR).alias(STATE)
    )
    tail = F.transform("_last", lambda bar: F.struct(*[bar[c].alias(c) for c in inputs]))
    if states is not None:
        last = last.join(states.select(key, F.col("tail").alias("_tail")), key, "left")
        tail = F.concat(F.coalesce("_tail", F.slice(tail, 1, 0)), tail)
    after = last.select(key, f"{STATE}.bars", tail.alias("tail"), f"{STATE}.totals", f"{STATE}.averages")
    after = after.withColumn("tail", F.slice("tail", F.greatest(F.size("tail") - reach, F.lit(0)) + 1, F.lit(reach)))
    if states is not None:
        after = after.unionByName(states.join(after.select(key), key, "left_anti"))
    return rows.drop(BAR, NROWS, STATE), after
