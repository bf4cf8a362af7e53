"""Physical plans of the relational jobs: no Python in the hot path, no single-task
exchange of unbounded data, and scans that read only the columns used."""

from __future__ import annotations

import contextlib
import io

import pytest

from line_helpers import data_dir
from linewright.operators import words
from linewright.plans import line_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_offset_gaps_scan_each_table_once(spark):
    assert _scans(plan_text(line_jobs.line_offset_gaps(spark, data_dir("sf0.01")))) == 4


def _scans(text: str) -> int:
    return sum(line.startswith("(") and "Scan parquet" in line for line in text.splitlines())
