"""Versioned table store on a shared folder.

Parquet overwrites are not atomic, so every publish writes a new version
folder and only then adds one record to an append-only manifest (each record
in a folder of its own, so concurrent publishes never share a commit).
Readers resolve a table through the manifest and never see a half-written
version.
The manifest is also what lets a stopped rebuild resume: each finished stage
appends a record to a stage log.

Stored tables can be registered in the session catalog under their plain
names as external Parquet tables (:meth:`TableStore.attach`), so SQL,
``ANALYZE TABLE`` and catalog checks see them.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import threading
import time
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

_MANIFEST_SCHEMA = "table_name string, version string, path string"
_STAGE_SCHEMA = "stage string, fingerprint string, version string"

# Names repeated on every line outgrow Parquet's usual dictionaries of 1 MB.
WRITE_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 16 * 1024 * 1024}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own; a
    cluster session without it is an error, as a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor shares")
        root = tempfile.mkdtemp(prefix="basketry-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def code_fingerprint() -> str:
    """Hash of this package's source, so stored stages of older code are not reused."""
    h = hashlib.sha1()
    pkg = Path(__file__).resolve().parent.parent
    for path in sorted(pkg.rglob("*.py")):
        h.update(path.relative_to(pkg).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:12]


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, register: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register
        self._paths: dict[str, str] | None = None
        self._runs: dict[str, tuple[str, str]] = {}
        self._lock = threading.Lock()

    @classmethod
    def for_inputs(cls, spark: SparkSession, raw_root: str, area: str = "warehouse") -> "TableStore":
        """The store that holds tables derived from the raw inputs under ``raw_root``."""
        where = raw_root.rstrip("/") if "://" in raw_root else os.path.abspath(raw_root)
        tag = hashlib.sha1(where.encode()).hexdigest()[:12]
        return cls(spark, f"{shared_root(spark)}/basketry/{area}-{tag}")

    # -- manifest ---------------------------------------------------------------
    def _read_log(self, name: str, schema: str) -> DataFrame | None:
        """Records under ``name``, one folder per record; None when there are none yet."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/*")
        except AnalysisException:
            return None

    def _append_log(self, name: str, row: tuple, schema: str) -> None:
        fields = [f.strip().split(" ")[0] for f in schema.split(",")]
        record = self.spark.range(1).select(*[F.lit(v).cast("string").alias(f)
                                              for f, v in zip(fields, row)])
        record.write.mode("errorifexists").parquet(f"{self.root}/{name}/{_new_version()}")

    def paths(self) -> dict[str, str]:
        """Current version path of every stored table, from the manifest."""
        log = self._read_log("_manifest/*", _MANIFEST_SCHEMA)
        found = {} if log is None else {
            r.table_name: r.path
            for r in log.groupBy("table_name").agg(F.max_by("path", "version").alias("path")).collect()}
        with self._lock:
            found.update(self._paths or {})
            self._paths = found
        return dict(found)

    def _lookup(self, name: str) -> str | None:
        """Current version path of one table; reads only that table's manifest records."""
        with self._lock:
            if self._paths is not None and name in self._paths:
                return self._paths[name]
        log = self._read_log(f"_manifest/{name}", _MANIFEST_SCHEMA)
        if log is None:
            return None
        row = log.agg(F.max_by("path", "version").alias("path")).first()
        if row is None or row.path is None:
            return None
        with self._lock:
            self._paths = {**(self._paths or {}), name: row.path}
        return row.path

    def exists(self, name: str) -> bool:
        return self._lookup(name) is not None

    # -- tables -------------------------------------------------------------------
    def new_path(self, name: str) -> str:
        """A fresh version folder for ``name``; write there, then :meth:`commit` it."""
        return f"{self.root}/tables/{name}/{_new_version()}"

    def commit(self, name: str, path: str) -> DataFrame:
        """Make the files at ``path`` the current version of ``name``; readers switch now."""
        version = path.rstrip("/").rsplit("/", 1)[-1]
        self._append_log(f"_manifest/{name}", (name, version, path), _MANIFEST_SCHEMA)
        with self._lock:
            self._paths = {**(self._paths or {}), name: path}
        if self.register:
            self._register(name, path)
        return self.spark.read.parquet(path)

    def publish(self, name: str, df: DataFrame, require_rows: bool = False) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and return the stored rows."""
        if require_rows and df.isEmpty():
            raise ValueError(f"refusing to store {name}: the input has no rows")
        path = self.new_path(name)
        df.write.mode("errorifexists").options(**WRITE_OPTIONS).parquet(path)
        return self.commit(name, path)

    def publish_many(self, frames: Mapping[str, DataFrame], require_rows: bool = False,
                     workers: int = 8) -> dict[str, DataFrame]:
        """Publish independent tables concurrently; Spark runs their jobs side by side."""
        with ThreadPoolExecutor(max_workers=workers) as pool:
            futures = {name: pool.submit(self.publish, name, df, require_rows)
                       for name, df in frames.items()}
            return {name: f.result() for name, f in futures.items()}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def path(self, name: str) -> str:
        found = self._lookup(name)
        if found is None:
            raise KeyError(f"table {name} has not been stored under {self.root}")
        return found

    def _register(self, name: str, path: str) -> None:
        if self.spark.catalog.tableExists(name):
            detail = self.spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").filter("col_name = 'Location'").first()
            if detail is None or not re.search(r"/tables/[^/]+/\d{20}-[0-9a-f]{8}$", detail.data_type.rstrip("/")):
                raise ValueError(f"the catalog has a table {name} that this store did not register; "
                                 "make another schema current first")
            if detail.data_type.rstrip("/").endswith(path.rsplit("/", 1)[-1]):
                return  # this version, with any statistics collected for it
            self.spark.sql(f"DROP TABLE `{name}`")
        self.spark.catalog.createTable(name, path=path, source="parquet")

    def attach(self, names=None) -> None:
        """Register stored tables in the session catalog under their names."""
        if names is None:
            targets = self.paths()
        else:
            targets = {n: p for n in names if (p := self._lookup(n)) is not None}
        for name, path in targets.items():
            self._register(name, path)

    def scratch(self, name: str) -> str:
        """A fresh folder under the store for files a job writes and reads back."""
        return f"{self.root}/scratch/{name}/{_new_version()}"

    # -- stages -------------------------------------------------------------------
    def last_run(self, stage: str) -> tuple[str, str] | None:
        """Fingerprint and version of the latest finished run of ``stage``, or None."""
        if stage not in self._runs:
            log = self._read_log(f"_stages/{stage}", _STAGE_SCHEMA)
            row = None if log is None else log.agg(
                F.max_by(F.struct("fingerprint", "version"), "version").alias("last")).first()
            if row is None or row.last is None:
                return None
            self._runs[stage] = tuple(row.last)
        return self._runs[stage]

    def mark_done(self, stage: str, fingerprint: str) -> None:
        version = _new_version()
        self._append_log(f"_stages/{stage}", (stage, fingerprint, version), _STAGE_SCHEMA)
        self._runs[stage] = (fingerprint, version)
