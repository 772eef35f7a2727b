"""Intermediate tables and plain files in the shared folder that the cluster names."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from mediaflow.sources.store import checkpoint_root


def new_folder(spark: SparkSession, label: str) -> str:
    """The URI of a fresh folder in the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:/") and not root.startswith("file://"):
        root = "file://" + root[len("file:"):]
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows read back from Parquet, so that later steps do not compute them again."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_new(uri: str):
    """An output stream for a new file; its folder is made if needed."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_file(uri: str):
    """A seekable input file."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
