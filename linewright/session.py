"""Session settings and shared scratch space.

Jobs that must materialise data (checkpoints, written outputs that a returned
DataFrame reads back) put it under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage; a
local session that has none (a notebook, a unit test) gets a fresh local folder.
"""

from __future__ import annotations

import logging
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Hadoop codec classes bundled with Spark (pure-Java LZO, no native library).
LZOP_CODEC = "io.airlift.compress.lzo.LzopCodec"
LZO_CODEC = "io.airlift.compress.lzo.LzoCodec"
# 256 KiB codec buffer: lzop blocks then hold at most 245,693 raw bytes, and
# reading such blocks back needs the same buffer size.
LZO_BUFFER_BYTES = 262144
# Largest stored block an lzop reader accepts (64 MiB).
LZOP_MAX_BLOCK = 64 * 1024 * 1024


def codec_options() -> dict[str, str]:
    """Per-call reader/writer options that register the LZO codecs."""
    return {
        "io.compression.codecs": f"{LZOP_CODEC},{LZO_CODEC}",
        "io.compression.codec.lzo.buffersize": str(LZO_BUFFER_BYTES),
    }


def scratch_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, creating a local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local($|\[)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="linewright-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", configured)
    sc.setCheckpointDir(configured)
    got = sc.getCheckpointDir() or configured
    return got.removeprefix("file:")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the scratch root, for one job's output."""
    return os.path.join(scratch_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def tune_for_skew(spark: SparkSession) -> None:
    """Runtime settings the jobs rely on: adaptive execution with skew splitting."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Task functions defined here import the package's own modules, so a zip of
    it is added to the context with ``addPyFile``; executors fetch it from the
    driver.
    """
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="linewright-pkg-")
    archive = shutil.make_archive(
        os.path.join(folder, "linewright"), "zip", root_dir=os.path.dirname(pkg), base_dir="linewright"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)
