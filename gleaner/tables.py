"""Table storage: Parquet folders with staged replacement and idempotent,
batch-named appends.

A :class:`TableStore` keeps each table in ``<root>/<name>.parquet``.  Appends
write one sub-folder per batch (rewriting a batch replaces it, so a retried
commit never duplicates rows); a replacement is written in full to a staging
folder and then swapped in, so a failure before the switch leaves the old
content readable.  A store may sit on a read-only ``base`` folder: a table
that has not been replaced in the store reads as the base rows plus the
store's appends, so nothing is copied to start a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner import schemas

_REPLACED_MARK = "_REPLACED"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project and cast ``df`` onto ``schema`` (columns by name, in order)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class _FS:
    """Minimal Hadoop FileSystem access, so the store works on any cluster file system."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return fs.exists(p)

    def is_folder(self, path: str) -> bool:
        fs, p = self._path(path)
        return fs.exists(p) and fs.getFileStatus(p).isDirectory()

    def mkdirs(self, path: str) -> None:
        fs, p = self._path(path)
        fs.mkdirs(p)

    def rename(self, src: str, dst: str) -> None:
        fs, s = self._path(src)
        _, d = self._path(dst)
        parent = d.getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        if not fs.rename(s, d):
            raise IOError(f"rename failed: {src} -> {dst}")

    def delete(self, path: str) -> None:
        fs, p = self._path(path)
        if fs.exists(p):
            fs.delete(p, True)

    def touch(self, path: str, text: str = "") -> None:
        fs, p = self._path(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def list_names(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p))


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self.fs = _FS(spark)

    # -- layout -----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _base_path(self, name: str) -> str | None:
        if not self.base:
            return None
        self._settle(name)
        candidate = f"{self.base}/{name}.parquet"
        if self.fs.exists(f"{self.path(name)}/{_REPLACED_MARK}"):
            return None
        return candidate if self.fs.exists(candidate) else None

    def _settle(self, name: str) -> None:
        """Finish a replacement that was published but stopped before its folders were switched."""
        for published in self.fs.list_names(f"{self.root}/_published/{name}"):
            staging, old = f"{self.root}/_staging/{name}-{published}", f"{self.root}/_retired/{name}-{published}"
            if self.fs.exists(staging):
                if self.fs.exists(self.path(name)) and not self.fs.exists(old):
                    self.fs.rename(self.path(name), old)
                self.fs.rename(staging, self.path(name))

    def _own_has_data(self, name: str) -> bool:
        self._settle(name)
        return self.fs.exists(self.path(name))

    def exists(self, name: str) -> bool:
        return self._own_has_data(name) or self._base_path(name) is not None

    # -- reading ------------------------------------------------------------
    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or schemas.TABLES[name]
        paths = []
        base = self._base_path(name)
        if base:
            paths.append(base)
        if self._own_has_data(name):
            paths.append(self.path(name))
        if not paths:
            raise FileNotFoundError(f"table {name} does not exist in {self.root}")
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)

    # -- writing ------------------------------------------------------------
    def ensure(self, name: str, schema: T.StructType | None = None) -> bool:
        """Create ``name`` empty with its schema if absent.  True when created."""
        if self.exists(name):
            return False
        schema = schema or schemas.TABLES[name]
        staging = f"{self.root}/_staging/{name}-{uuid.uuid4().hex}"
        self.spark.createDataFrame([], schema).write.parquet(f"{staging}/part-0")
        self.fs.touch(f"{staging}/{_REPLACED_MARK}")
        if self.exists(name):  # another writer won; keep its table
            self.fs.delete(staging)
            return False
        self.fs.rename(staging, self.path(name))
        return True

    def append(self, name: str, df: DataFrame, batch_id: str | None = None) -> str:
        """Append rows as the sub-folder ``batch-<batch_id>``.

        Writing the same batch id again replaces that sub-folder, so a retried
        commit cannot duplicate rows.  Returns the written folder.
        """
        schema = schemas.TABLES.get(name)
        out = conform(df, schema) if schema is not None else df
        batch_id = batch_id or uuid.uuid4().hex
        target = f"{self.path(name)}/batch-{batch_id}"
        out.write.mode("overwrite").parquet(target)
        return target

    def adopt(self, name: str, folder: str, batch_id: str) -> str:
        """Move an already written Parquet folder into ``name`` as one batch.

        Re-adopting a batch that is already in place is a no-op.
        """
        target = f"{self.path(name)}/batch-{batch_id}"
        if self.fs.exists(target):
            return target
        self.fs.rename(folder, target)
        return target

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace all rows of ``name`` with ``df``.

        ``df`` is written in full to a staging folder first, so it may be
        computed from ``name`` itself.  Creating one marker file publishes it:
        stopped before that, the old table stays; stopped after it, the next
        access finishes the switch.
        """
        schema = schemas.TABLES.get(name)
        out = conform(df, schema) if schema is not None else df
        token = uuid.uuid4().hex
        staging = f"{self.root}/_staging/{name}-{token}"
        out.write.parquet(f"{staging}/part-0")
        self.fs.touch(f"{staging}/{_REPLACED_MARK}")
        self.fs.touch(f"{self.root}/_published/{name}/{token}")
        # The previous content is kept under _retired/ for the operator to remove.
        self._settle(name)

    # -- commit log ---------------------------------------------------------
    def _log(self, log: str, key: str) -> str:
        return f"{self.root}/_commits/{log}/{key}"

    def is_committed(self, log: str, key: str) -> bool:
        return self.fs.exists(self._log(log, key))

    def mark_committed(self, log: str, key: str) -> None:
        self.fs.touch(self._log(log, key))

    def committed(self, log: str) -> list[str]:
        return self.fs.list_names(f"{self.root}/_commits/{log}")

    def staging_path(self, label: str) -> str:
        return f"{self.root}/_staging/{label}"
