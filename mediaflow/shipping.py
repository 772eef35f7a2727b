"""Make this package importable in Python workers.

The decoder and the few vectorised helpers run in Python tasks.  When the
application was not submitted with ``--py-files``, this zips the package once
per Spark context and registers it with ``addPyFile`` so every executor,
including ones started later, receives it.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_SHIPPED: set[str] = set()


def _package_zip() -> str:
    root = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="mediaflow-code-")
    path = os.path.join(out_dir, "mediaflow.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    rel = os.path.relpath(full, os.path.dirname(root))
                    zf.write(full, rel)
    return path


def ship_package(spark: SparkSession) -> None:
    """Register the package with the Spark context once (no-op if already shipped)."""
    sc = spark.sparkContext
    app = sc.applicationId
    submitted = sc.getConf().get("spark.submit.pyFiles", "") or ""
    if "mediaflow" in submitted:
        return
    with _LOCK:
        if app in _SHIPPED:
            return
        sc.addPyFile(_package_zip())
        _SHIPPED.add(app)
