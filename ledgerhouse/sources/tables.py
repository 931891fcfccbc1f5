"""Parquet warehouse tables with staged writes and atomic publishing.

Overwriting Parquet in place loses the old rows when the job fails, and leaves stale rows when a rebuilt day
is empty. Instead, every write goes to a new folder and is then published through a small manifest that lists
the folders in each partition:

    <table>/rows/batch=<n>/[<day column>=<day>/ or bucket=<b>/]*.parquet
    <table>/manifest/<version>.json

A read is a plain scan of those folders. An interrupted job publishes nothing, and a job can read the table that
it is replacing. This module never deletes files; `Table.unused_paths` lists what a retention policy can remove.
A table supports one writer at a time.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.schemas import TableSpec, ddl
from ledgerhouse.session import copy_with_settings, with_listing_parallelism
from ledgerhouse.sources.folders import Folder

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Only the DataSource V2 Parquet reader can compute counts from file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given columns that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items())
        )
        .limit(0)
    )


@dataclass(frozen=True)
class Partition:
    """Metadata for a day partition, a bucket, or an entire unpartitioned table.

    batches: IDs of the batches that contain its rows; empty if it was built with no rows.
    changed: batch ID of the latest write, which is that write's timestamp in microseconds.
    built_from: the input lineage recorded by that write.
    """

    batches: Sequence[int]
    changed: int
    built_from: str | None = None


@dataclass(frozen=True)
class Manifest:
    """A published table snapshot. `emptied_at` is the version of the last truncation; `note` is writer metadata."""

    columns: str
    version: int = 0
    partitions: Mapping[str, Partition] = field(default_factory=dict)
    emptied_at: int = 0
    note: str | None = None


@dataclass(frozen=True)
class StagedWrite:
    """An unpublished write, with the partitions it wrote and the partitions it will replace."""

    base: Manifest
    number: int
    written: Collection[str]
    replacing: Collection[str] | None


class Table:
    """A manifest-backed Parquet table. It reads as empty until the first write."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, path)
        self._rows_by_path: dict[str, int] = {}

    def manifest(self) -> Manifest:
        manifest_path = self.folder.last_match("manifest/*.json")
        if manifest_path is None:
            return Manifest(ddl(self.spec.columns))
        fields = json.loads(self.folder.read_text(manifest_path))
        if fields["columns"] != ddl(self.spec.columns):
            raise ValueError(
                f"{self.folder.path} holds a table with other columns: {fields['columns']}"
            )
        partitions = {
            key: Partition(**partition)
            for key, partition in fields.pop("partitions").items()
        }
        return Manifest(**fields, partitions=partitions)

    def versions(self) -> dict[str, int]:
        """Return each partition's version, which changes whenever its rows change."""
        return {
            name: partition.changed
            for name, partition in self.manifest().partitions.items()
        }

    def days(self) -> set[date]:
        """Return the days that have been built, including empty ones."""
        return {
            date.fromisoformat(name)
            for name in self.manifest().partitions
            if name != NULL_PARTITION
        }

    def read(self, partitions: Iterable[date | str] | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later writes. File listing is limited to the given partitions."""
        published = self.manifest().partitions
        selected = (
            published if partitions is None else published.keys() & map(str, partitions)
        )
        return self._scan(
            [
                self._path(batch_id, name)
                for name in sorted(selected)
                for batch_id in published[name].batches
            ]
        )

    def count_by_day(self, days: Iterable[date]) -> dict[date, int]:
        """Return the published row count for each day. Written folders are immutable, so their counts are cached."""
        batches = {
            name: partition.batches
            for name, partition in self.manifest().partitions.items()
        }
        paths = {
            day: [
                self._path(batch_id, str(day)) for batch_id in batches.get(str(day), ())
            ]
            for day in days
        }
        if uncached := [
            path
            for day_paths in paths.values()
            for path in day_paths
            if path not in self._rows_by_path
        ]:
            for batch_id, day, row_count in self._footer_counts(uncached).collect():
                self._rows_by_path[self._path(batch_id, str(day))] = row_count
        return {
            day: sum(self._rows_by_path[path] for path in day_paths)
            for day, day_paths in paths.items()
        }

    def stage(
        self,
        rows: DataFrame,
        overwrite_partitions: Iterable[date | str] | None,
        *,
        arranged: bool = False,
    ) -> StagedWrite:
        """Stage a write that replaces `overwrite_partitions` (the whole table if None) and appends to any others.

        Rows are rebalanced to avoid small files, unless `arranged` indicates they are already suitably partitioned.
        """
        base = self.manifest()
        batch_id = max(
            [
                time.time_ns() // 1000,
                *(partition.changed + 1 for partition in base.partitions.values()),
            ]
        )
        cast_exprs = {
            name: f"CAST(`{name}` AS {dtype})"
            for name, dtype in self.spec.columns.items()
        }
        partitioning = self.spec.partitioning
        typed_df = rows.selectExpr(
            *(
                f"{expr} AS `{name}`"
                for name, expr in (partitioning | cast_exprs).items()
            )
        )
        if partitioning and not arranged:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            typed_df = typed_df.hint("rebalance", *partitioning)
        typed_df.write.partitionBy(*partitioning).parquet(self._path(batch_id))
        written = (
            [
                name.partition("=")[2]
                for name in self.folder.names(f"rows/batch={batch_id}/*=*")
            ]
            if partitioning
            else [""]
        )
        return StagedWrite(
            base,
            batch_id,
            set(written),
            (
                None
                if overwrite_partitions is None
                else set(map(str, overwrite_partitions))
            ),
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        return self._scan([self._path(staged.number, name) for name in staged.written])

    def publish(
        self,
        staged: StagedWrite,
        lineage: Mapping[date, str] | None = None,
        note: str | None = None,
    ) -> None:
        """Publish a staged write atomically. Fails if another write has been published since it was staged."""
        lineage_by_partition = {
            str(day): inputs for day, inputs in (lineage or {}).items()
        }
        partitions = {} if staged.replacing is None else dict(staged.base.partitions)
        for name in {*staged.written, *(staged.replacing or ())}:
            retained_batches = (
                partitions[name].batches
                if name in partitions and name not in staged.replacing
                else []
            )
            new_batches = [staged.number] if name in staged.written else []
            partitions[name] = Partition(
                [*retained_batches, *new_batches],
                staged.number,
                lineage_by_partition.get(name),
            )
        self._succeed(
            replace(staged.base, partitions=partitions, note=note or staged.base.note)
        )

    def append(self, rows: DataFrame) -> None:
        self.publish(self.stage(rows, ()))

    def replace_all(self, rows: DataFrame) -> None:
        self.publish(self.stage(rows, None))

    def replace_days(
        self,
        rows: DataFrame,
        days: Iterable[date],
        lineage: Mapping[date, str] | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite only the given day partitions with `rows`. A day with no new rows becomes empty."""
        staged = self.stage(rows, days, arranged=arranged)
        if unexpected_days := set(staged.written) - set(staged.replacing):
            raise ValueError(
                f"rows are dated outside the days to replace: {', '.join(sorted(unexpected_days))}"
            )
        self.publish(staged, lineage)

    def truncate(self) -> None:
        current = self.manifest()
        self._succeed(
            Manifest(current.columns, current.version, emptied_at=current.version + 1)
        )

    def unused_paths(self) -> list[str]:
        """List paths the current snapshot does not reference: replaced or unfinished writes and old manifests."""
        partitions = self.manifest().partitions
        referenced = {
            self._path(batch_id, name)
            for name, partition in partitions.items()
            for batch_id in partition.batches
        }
        data_dirs = [f"rows/{batch}" for batch in self.folder.names("rows/batch=*")]
        if self.spec.partitioning:
            data_dirs = [
                f"{batch_dir}/{name}"
                for batch_dir in data_dirs
                for name in self.folder.names(f"{batch_dir}/*=*")
            ]
        manifests = [
            f"manifest/{name}" for name in self.folder.names("manifest/*.json")[:-1]
        ]
        return [
            path
            for name in data_dirs + manifests
            if (path := f"{self.folder.path}/{name}") not in referenced
        ]

    def _succeed(self, snapshot: Manifest) -> None:
        manifest = replace(snapshot, version=snapshot.version + 1)
        temp_path = f"manifest/{uuid.uuid4().hex}.draft"
        self.folder.create_text(
            f"manifest/{manifest.version:012d}.json",
            json.dumps(asdict(manifest)),
            temp_path,
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.spec.columns)
        reader = self.spark.read.schema(ddl(self.spec.columns)).option(
            "basePath", f"{self.folder.path}/rows"
        )
        with with_listing_parallelism(self.spark):
            return reader.parquet(*paths).selectExpr(
                *(f"`{name}`" for name in self.spec.columns)
            )

    def _footer_counts(self, paths: Sequence[str]) -> DataFrame:
        spark = copy_with_settings(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS)
        reader = spark.read.schema(ddl(self.spec.columns)).option(
            "basePath", f"{self.folder.path}/rows"
        )
        with with_listing_parallelism(spark):
            # Aggregate pushdown requires grouping by every partition column; otherwise Spark scans the rows.
            return reader.parquet(*paths).groupBy("batch", self.spec.day_column).count()

    def _path(self, batch_id: int, partition: str = "") -> str:
        segments = [
            f"{column}={partition}" for column in self.spec.partitioning if partition
        ]
        return "/".join([f"{self.folder.path}/rows/batch={batch_id}", *segments])
