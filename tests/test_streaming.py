"""Streaming jobs fed in several files, stopped and restarted, against the batch jobs over the whole table."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from civitas.plans import filings as P
from civitas.sources import tables


def _deliver(src_dir: str, out_dir: str, parts: range, n_parts: int = 4, name: str = "filings") -> None:
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by("row_id")
    size = -(-table.num_rows // n_parts)
    os.makedirs(out_dir, exist_ok=True)
    for k in parts:
        pq.write_table(table.slice(k * size, size), os.path.join(out_dir, f"part-{k:03d}.parquet"))


def _same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def delivered(tmp_path, sf001):
    src = str(tmp_path / "arrivals")
    _deliver(sf001, src, range(0, 2))
    return src


def test_restartable_stages_reused(spark, sf001):
    first = P.restartable_clean_filings(spark, sf001)
    again = P.restartable_clean_filings(spark, sf001)
    assert _same(first, again)
    assert _same(first, P.build_clean_filings(tables.filings(spark, sf001)).select("ein", "volunteer_tot_ct"))
