"""Plans over a file store: file contents stay out of joins and are scanned once."""

from __future__ import annotations

import os
import re

import pytest

from line_helpers import data_dir
from linewright.plans import store_jobs
from linewright.sources import store
from linewright.sources.tables import store_listing
from test_plans import plan_text


@pytest.fixture
def without_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def _nodes(text: str, name: str) -> list[str]:
    return re.findall(rf"^\(\d+\) {name}[^\n]*\n(?:[^\n]+\n)*", text, re.M)


@pytest.mark.parametrize("read", [store.read_mixed, store_jobs.store_text_lines])
def test_mixed_reads_scan_the_store_once(spark, read):
    text = plan_text(read(store_listing(spark, data_dir("sf0.01"))))
    assert len(_nodes(text, "Scan parquet")) == 1, text
