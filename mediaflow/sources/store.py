"""Stored tables as versioned Parquet directories, plus key-based upserts.

A table ``name`` under a store root is a set of snapshot directories
``<root>/<name>/v=<n>``.  A write always goes to a new snapshot, and the table
is read from the newest snapshot that finished (Spark's ``_SUCCESS`` marker),
so a job never overwrites the path it is reading and a run that dies midway
leaves the previous snapshot in place.  Tables of one part per batch (rejects)
keep snapshots of each part, so a batch that runs again replaces its own rows.
Append-only tables (audit) add files to one directory instead.

Tables that many small batches change are split into buckets by a hash of their key.  Their snapshots hold a
manifest that names the folder of each bucket, so an update writes only the buckets it touches and
takes over the others.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 8
MANIFEST = "_buckets.json"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    The Spark context's checkpoint directory is pointed at it when it is not
    set yet.  Only a ``local`` master, where every task runs on this machine,
    falls back to a fresh temporary folder; a cluster without the setting is
    an error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    opt = sc._jsc.sc().getCheckpointDir()
    current = opt.get() if opt.isDefined() else None
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mediaflow-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to shared storage before running jobs that write tables")
    opt = sc._jsc.sc().getCheckpointDir()
    return opt.get().rstrip("/")


def new_store_root(spark: SparkSession, label: str = "store") -> str:
    """A fresh store folder for one run, under the session's checkpoint directory."""
    return f"{checkpoint_root(spark)}/mediaflow-{label}-{uuid.uuid4().hex[:12]}"


def bucket_of(key: Sequence[str], buckets: int) -> Column:
    """The bucket of a row by its key."""
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


class Store:
    """A folder of versioned tables; ``buckets`` is the number of buckets of tables that are split.

    More buckets make small updates cheaper and full reads dearer; some hundred megabytes a bucket suit a cluster.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, name: str, finished: bool = True) -> list[int]:
        base = self._path_cls(f"{self.root}/{name}")
        if not self._fs.exists(base):
            return []
        out = []
        for st in self._fs.listStatus(base):
            n = st.getPath().getName()
            if n.startswith("v=") and (
                    not finished or self._fs.exists(self._path_cls(f"{st.getPath().toString()}/_SUCCESS"))):
                out.append(int(n[2:]))
        return sorted(out)

    def path(self, name: str) -> str | None:
        v = self._versions(name)
        return f"{self.root}/{name}/v={v[-1]}" if v else None

    def exists(self, name: str) -> bool:
        return self.path(name) is not None

    def read(self, name: str) -> DataFrame:
        p = self.path(name)
        if p is None:
            raise FileNotFoundError(f"table {name!r} has no complete snapshot under {self.root}")
        manifest = self._manifest(name)
        return self.spark.read.parquet(p) if manifest is None else self._read_folders(manifest, manifest["folders"])

    def _manifest(self, name: str) -> dict | None:
        """The manifest of a table's newest snapshot if that is split into buckets."""
        file = self._path_cls(f"{self.path(name)}/{MANIFEST}")
        if not self.exists(name) or not self._fs.exists(file):
            return None
        stream = self._fs.open(file)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def _read_folders(self, manifest: dict, buckets: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        folders = [manifest["folders"][b] for b in buckets if b in manifest["folders"]]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def touched_buckets(self, name: str, rows: DataFrame, key: Sequence[str]) -> list[int] | None:
        """The buckets of ``name`` that the keys of ``rows`` fall into; None, for all, if it is not split yet."""
        manifest = self._manifest(name)
        if manifest is None:
            return None
        return sorted(r[0] for r in rows.select(bucket_of(key, manifest["buckets"])).distinct().collect())

    def read_buckets(self, name: str, touched: Sequence[int] | None) -> DataFrame:
        """The rows of some buckets; of all for None."""
        manifest = self._manifest(name)
        return self.read(name) if manifest is None or touched is None else self._read_folders(manifest, map(str, touched))

    def write_buckets(self, name: str, df: DataFrame, key: Sequence[str], touched: Sequence[int] | None = None) -> DataFrame:
        """Replace the ``touched`` buckets by the rows of ``df``, which lie in them, and return the whole table.

        With None every bucket is replaced.  The data come first and the manifest last, so a write that fails
        leaves the previous snapshot in place.
        """
        old = self._manifest(name) if touched is not None else None
        buckets = old["buckets"] if old else self.buckets
        data = f"{self.root}/{name}/data={uuid.uuid4().hex}"
        split = df.withColumn("bucket", bucket_of(key, buckets)).repartition("bucket").sortWithinPartitions("bucket", *key)
        split.write.partitionBy("bucket").parquet(data)
        written = [st.getPath() for st in self._fs.listStatus(self._path_cls(data))]
        new = {p.getName()[7:]: p.toString() for p in written if p.getName().startswith("bucket=")}
        kept = {b: folder for b, folder in old["folders"].items() if int(b) not in touched} if old else {}
        return self._publish(name, {"buckets": buckets, "folders": kept | new, "schema": json.loads(df.schema.json())})

    def share_buckets(self, source: str, name: str) -> DataFrame:
        """Make ``name`` a table with the rows that ``source`` has now, without copying them."""
        return self._publish(name, self._manifest(source))

    def _publish(self, name: str, manifest: dict) -> DataFrame:
        target = self.new_path(name)
        for file, content in ((MANIFEST, json.dumps(manifest)), ("_SUCCESS", "")):
            stream = self._fs.create(self._path_cls(f"{target}/{file}"), False)
            stream.write(content.encode())
            stream.close()
        return self.read(name)

    def new_path(self, name: str) -> str:
        """The folder of the next snapshot of ``name``."""
        taken = self._versions(name, finished=False)  # also by writes that failed midway
        return f"{self.root}/{name}/v={taken[-1] + 1 if taken else 0}"

    def write(self, name: str, df: DataFrame, sort_by: Sequence[str] | None = None) -> DataFrame:
        """Write a new snapshot of ``name`` and return it read back from storage.

        ``sort_by`` orders rows within files by a lookup key, so Parquet row
        group statistics let key lookups skip most of the table.
        """
        target = self.new_path(name)
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    def write_batch(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the rows of one batch; they replace those that an earlier try of the batch wrote."""
        return self.write(f"{name}/batch={batch_id}", df)

    def batches(self, name: str) -> list[int]:
        """The batches that wrote rows to ``name``."""
        base = self._path_cls(f"{self.root}/{name}")
        found = [st.getPath().getName() for st in self._fs.listStatus(base)] if self._fs.exists(base) else []
        return sorted(int(part[6:]) for part in found if part.startswith("batch=") and self.exists(f"{name}/{part}"))

    def read_batches(self, name: str) -> DataFrame:
        """The rows of all batches."""
        return self.spark.read.parquet(*(self.path(f"{name}/batch={b}") for b in self.batches(name)))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to an append-only table and return the whole table."""
        target = f"{self.root}/{name}/log"
        df.write.mode("append").parquet(target)
        return self.spark.read.parquet(target)

    def read_log(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}/log")
