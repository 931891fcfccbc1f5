"""Access to the tables and run log under a warehouse root folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerhouse.schemas import RUN_LOG, TableSpec, make_copy_spec
from ledgerhouse.sources.folders import Folder
from ledgerhouse.sources.inputs import read_input
from ledgerhouse.sources.run_log import COMPLETED, LogEntry, RunLog, utc_now
from ledgerhouse.sources.scratch import create_scratch_folder
from ledgerhouse.sources.tables import Table


class Warehouse:
    """A collection of tables stored at `<root>/<layer>/<name>`. The root must be accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.log = RunLog(spark, self.path(RUN_LOG))
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the checkpoint folder. It exists until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        path = self.path(spec)
        if path not in self._tables or self._tables[path].spec != spec:
            self._tables[path] = Table(self.spark, path, spec)
        return self._tables[path]

    def empty_copy(self, spec: TableSpec) -> Table:
        """Truncate and return the table's copy, creating it if it does not exist."""
        copy = self.table(make_copy_spec(spec))
        copy.truncate()
        return copy

    def truncate(self, spec: TableSpec) -> None:
        """Truncate a table and record the operation in the run log."""
        process_name = f"TRUNCATE {spec.name.upper()}"
        with self.log.watching(process_name) as start_time:
            self.table(spec).truncate()
            self.log.append([LogEntry(process_name, start_time, utc_now(), COMPLETED)])

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read a warehouse folder's run log, falling back to `etl_logs.parquet` for a folder of input tables."""
    warehouse = Warehouse(spark, folder)
    if Folder(spark, warehouse.log.path).exists():
        return warehouse.log.numbered().select(*RUN_LOG.columns)
    return read_input(spark, folder, RUN_LOG)
