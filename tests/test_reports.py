"""Approximate reports, the RSI sweep, folder reruns and corrections, checked by their laws."""

from __future__ import annotations

import os

from candela.plans import enrichment


def test_folder_rerun_replaces(spark, sf001):
    first = enrichment.write_enriched_folder(spark, sf001).count()
    second = enrichment.write_enriched_folder(spark, sf001).count()
    assert first == second
