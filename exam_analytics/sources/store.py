"""Stored tables: versioned runs, tables replaced as a whole, and append-only tables.

Each write puts its tables in a fresh run folder and, only after every table
is complete, adds a commit marker. Readers take the latest (or first)
committed run, so a failed or stopped run leaves earlier tables readable and
unchanged, and a rerun never mixes its rows into an earlier run's files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """A run id that sorts by creation time."""
    return f"r{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


COMMIT = "run string, origem string"


class TableStore:
    """Committed runs of a set of tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, run_id: str, name: str) -> str:
        return f"{self.root}/data/{run_id}/{name}"

    def write_table(self, run_id: str, name: str, df: DataFrame,
                    partition_by: list[str] | None = None) -> str:
        path = self.table_path(run_id, name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit(self, run_id: str, origin: str | None = None) -> None:
        """Make a run visible; ``origin`` names the state of the inputs it was made from."""
        marker = self.spark.createDataFrame([(run_id, origin)], COMMIT)
        marker.coalesce(1).write.mode("overwrite").json(f"{self.root}/commits/{run_id}")

    def write(self, tables: dict[str, DataFrame], run_id: str | None = None) -> str:
        """Write all ``tables`` into a new run and commit it."""
        run_id = run_id or new_run_id()
        for name, df in tables.items():
            self.write_table(run_id, name, df)
        self.commit(run_id)
        return run_id

    def _marks(self) -> DataFrame | None:
        try:
            return (self.spark.read.option("recursiveFileLookup", "true")
                    .schema(COMMIT).json(f"{self.root}/commits").where("run is not null"))
        except AnalysisException:
            return None

    def runs(self) -> list[str]:
        """Committed run ids, oldest first."""
        marks = self._marks()
        return sorted(r.run for r in marks.collect()) if marks is not None else []

    def latest(self) -> str | None:
        return self._edge("max(run)")

    def first(self) -> str | None:
        return self._edge("min(run)")

    def origin(self) -> str | None:
        """What the latest committed run was made from."""
        return self._edge("max_by(origem, run)")

    def _edge(self, which: str) -> str | None:
        marks = self._marks()
        return marks.selectExpr(which).first()[0] if marks is not None else None

    def read(self, run_id: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(run_id, name))


class CurrentTables:
    """Tables with one current version that is only ever replaced as a whole.

    There are two folders. A new version overwrites the folder that is not in
    use, and a commit marker then makes it the current one. The old version stays
    readable until that moment, and reruns do not pile up versions. One writer at
    a time is expected.
    """

    FOLDERS = ("a", "b")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = TableStore(spark, self.root)

    def replace(self, tables: dict[str, DataFrame], origin: str = "",
                partition_by: dict[str, list[str]] | None = None) -> None:
        """Write ``tables`` as the new version; ``origin`` names the state of their inputs."""
        folder = self.FOLDERS[self.folder() == self.FOLDERS[0]]
        for name, df in tables.items():
            columns = (partition_by or {}).get(name, [])
            df.write.mode("overwrite").partitionBy(*columns).parquet(
                f"{self.root}/{folder}/{name}")
        self._commits.commit(new_run_id(), f"{folder}:{origin}")

    def folder(self) -> str | None:
        """The folder of the current version, or None if there is none yet."""
        mark = self._commits.origin()
        return mark.partition(":")[0] if mark else None

    def origin(self) -> str | None:
        mark = self._commits.origin()
        return mark.partition(":")[2] if mark else None

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{self.folder()}/{name}")


class AppendLog:
    """Append-only tables under ``root`` with atomic, multi-table commits.

    An append writes every table's new rows into a ``lote=<batch>`` folder
    and then adds one commit marker; readers see only committed batches. A
    batch stopped midway is never visible, and a retried append writes a
    fresh batch. Stored rows are never rewritten or removed.
    """

    BATCH_COL = "lote"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = TableStore(spark, self.root)

    def batches(self) -> list[str]:
        return self._commits.runs()

    def append(self, tables: dict[str, DataFrame], batch: str | None = None) -> str:
        batch = batch or new_run_id()
        self.stage(batch, tables)
        self.commit(batch)
        return batch

    def stage(self, batch: str, tables: dict[str, DataFrame]) -> None:
        """Write rows of a batch that nobody sees before :meth:`commit`."""
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self._folder(batch, name))

    def staged(self, batch: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self._folder(batch, name))

    def commit(self, batch: str, origin: str | None = None) -> None:
        self._commits.commit(batch, origin)

    def origin(self) -> str | None:
        """What the latest committed batch was made from."""
        return self._commits.origin()

    def _folder(self, batch: str, name: str) -> str:
        return f"{self.root}/tables/{name}/{self.BATCH_COL}={batch}"

    def read(self, name: str, exclude: tuple[str, ...] = (), pending: str | None = None,
             with_batch: bool = False) -> DataFrame | None:
        """Committed rows of ``name`` (without the batch column by default), or None if none.

        Batches in ``exclude`` are left out, so a replayed batch can compare
        itself with everything committed before it; ``pending`` adds one that is
        not committed yet.
        """
        batches = [b for b in self.batches() if b not in exclude] + [pending] * bool(pending)
        if not batches:
            return None
        try:
            rows = self.spark.read.parquet(f"{self.root}/tables/{name}")
        except AnalysisException:
            return None
        committed = rows.where(F.col(self.BATCH_COL).isin(batches))
        return committed if with_batch else committed.drop(self.BATCH_COL)
