"""Memory that a Python worker needs for its texts."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from candela.llm.toxicity import Model
from candela.llm.work import slices


def test_scoring_a_large_batch_takes_little_memory():
    batch = pa.RecordBatch.from_pydict({"id": list(range(2000)), "text": ["some words of a text " * 100] * 2000})
    model = Model(np.ones(1 << 20, dtype=np.float32), np.zeros(3))
    model.above(batch.column(1)[:1])
    tracemalloc.start()
    rows = sum(len(model.above(part.column(1))) for part in slices(iter([batch]), 1))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 2000
    assert peak < 64 << 20
