"""Tables of a store as plain Parquet folders, one per version.

A version of a table is the folder ``<root>/<table>/<version>-<time>``, which
any tool can read. Spark marks a folder as complete when a write has finished,
so readers see the old version or the whole new one. Nothing is overwritten:
a repeated write of a version, such as that of a replayed stream batch, gets a
folder of its own. Tables that a store starts from stay where they are.

A store assumes one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealbook.sources.tables import conform


def shared_root(spark: SparkSession, path: str | None = None) -> str:
    """The folder for job outputs: ``path``, else the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names storage every executor shares;
    without either setting there is no safe place to write and this raises.
    """
    if path:
        return path.rstrip("/")
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = conf or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("no output folder: pass one or set spark.checkpoint.dir")
    return root.rstrip("/") + "/dealbook"


def new_run_folder(spark: SparkSession, job: str, path: str | None = None) -> str:
    """A fresh folder under the shared root for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark, path)}/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned tables under one root folder; ``start`` has the paths of tables that exist already."""

    def __init__(self, spark: SparkSession, root: str, start: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.start = dict(start or {})

    def _folders(self, path: str) -> list[str]:
        """Names of the folders in a folder, in order."""
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = where.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(where):
            return []
        return sorted(f.getPath().getName() for f in files.listStatus(where) if f.isDirectory())

    def _complete(self, path: str) -> bool:
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        return mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(mark)

    def members(self, group: str) -> list[str]:
        """Names of the tables ``<group>/<name>``."""
        return [name for name in self._folders(f"{self.root}/{group}") if self.version(f"{group}/{name}")]

    def version(self, table: str, version: str = "") -> str | None:
        """The newest complete version, or write of ``version``, as ``<version>-<time>``; None if there is none."""
        return next((name for name in reversed(self._folders(f"{self.root}/{table}"))
                     if name.startswith(version) and self._complete(f"{self.root}/{table}/{name}")), None)

    def next_version(self, table: str) -> str:
        newest = self.version(table)
        return f"{int(newest.split('-')[0]) + 1 if newest else 1:010d}"

    def write(self, table: str, df: DataFrame, version: str | None = None) -> str:
        """Write ``df`` as a new version, or again as ``version``; returns the folder."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        path = f"{self.root}/{table}/{version or self.next_version(table)}-{stamp}"
        df.write.parquet(path)
        return path

    def path(self, table: str, version: str | None = None) -> str | None:
        """The folder of a version, by default of the newest; the starting table if there is none."""
        version = version or self.version(table)
        return f"{self.root}/{table}/{version}" if version else self.start.get(table)

    def has(self, table: str) -> bool:
        return self.path(table) is not None

    def read(self, table: str, schema: StructType | None = None, version: str | None = None) -> DataFrame:
        """A version of a table, by default the newest."""
        path = self.path(table, version)
        if path is None:
            raise ValueError(f"no table {table!r} in {self.root}")
        df = self.spark.read.parquet(path)
        return conform(df, schema) if schema is not None else df

    def read_start(self, table: str, schema: StructType) -> DataFrame:
        """A table as it was before this store wrote any version."""
        return conform(self.spark.read.parquet(self.start[table]), schema)
