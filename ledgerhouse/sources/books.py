"""Access to the six detail tables from which all other tables are derived."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse import schemas
from ledgerhouse.functions.accounts import ROUBLE_CODES
from ledgerhouse.operators.currency import DEFAULT_RATE
from ledgerhouse.schemas import TableSpec, per_delivery
from ledgerhouse.sources.folders import Folder
from ledgerhouse.sources.inputs import read_input
from ledgerhouse.sources.warehouse import Warehouse


def collect_distinct_days(rows: DataFrame, column: str) -> list[date]:
    """Return a column's distinct non-null dates, sorted. Dates have low cardinality, so collecting them is safe."""
    return sorted(
        day for (day,) in rows.select(column).distinct().collect() if day is not None
    )


@dataclass(frozen=True)
class Conventions:
    """The currency codes of rouble accounts and the fallback for missing exchange rates."""

    rouble_codes: tuple[str, ...] = ROUBLE_CODES
    default_rate: Decimal = DEFAULT_RATE

    def __post_init__(self) -> None:
        if not self.rouble_codes or not all(
            code.isalnum() for code in self.rouble_codes
        ):
            raise ValueError(f"{self.rouble_codes} are not currency codes")

    @property
    def is_rouble(self) -> str:
        """SQL predicate matching rouble-denominated account versions."""
        return f"currency_code IN ({', '.join(map(repr, self.rouble_codes))})"


@dataclass(frozen=True)
class Books:
    """The detail tables of one or more ledgers. Each is opened lazily and pinned to its snapshot at first access.

    scope: the columns, present in every table, that identify an independent ledger, such as `delivery_id`. The
        standard marts include them in their join and grouping keys, so one job processes all ledgers.
    read_versions: returns a table's version tokens, which change whenever its rows do. They are keyed by date, or
        by '' for the whole table.
    """

    open_table: Callable[[TableSpec], DataFrame]
    scope: tuple[str, ...] = ()
    read_versions: Callable[[TableSpec], Mapping[str, object]] = lambda spec: {}
    conventions: Conventions = Conventions()
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False)
    _versions: dict[str, Mapping[str, object]] = field(default_factory=dict, init=False)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Books:
        """Open the detail tables in a directory of Parquet tables or a warehouse directory."""
        folder = Folder(spark, data_dir)
        if folder.exists(schemas.ACCOUNTS.layer):
            return cls.from_warehouse(Warehouse(spark, data_dir))
        return cls(
            lambda spec: read_input(spark, data_dir, spec),
            read_versions=lambda spec: {"": folder.signature(f"{spec.name}.parquet")},
        )

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Books:
        """Open a warehouse's detail tables. Raise if no accounts have been loaded, to avoid emptying the marts."""
        if not warehouse.table(schemas.ACCOUNTS).manifest().version:
            raise ValueError(f"no accounts have been loaded into {warehouse.root}")
        return cls(
            lambda spec: warehouse.table(spec).read().select(*spec.loaded_columns),
            read_versions=lambda spec: warehouse.table(spec).versions(),
        )

    @classmethod
    def from_delivery(cls, warehouse: Warehouse, delivery_id: int) -> Books:
        """Open the detail tables of a delivery that was loaded as an independent ledger."""
        bucket = str(delivery_id % schemas.BUCKETS)

        def open_table(spec: TableSpec) -> DataFrame:
            df = (
                warehouse.table(per_delivery(spec))
                .read([bucket])
                .filter(f"delivery_id = {int(delivery_id)}")
            )
            return df.select(*spec.loaded_columns)

        def read_versions(spec: TableSpec) -> dict[str, tuple]:
            return {
                "": (
                    delivery_id,
                    warehouse.table(per_delivery(spec)).versions().get(bucket),
                )
            }

        return cls(open_table, read_versions=read_versions)

    def table(self, spec: TableSpec) -> DataFrame:
        if spec.name not in self._opened:
            # Read the version first, so a concurrent write makes results look stale rather than falsely up to date.
            self.version(spec)
            self._opened[spec.name] = self.open_table(spec)
        return self._opened[spec.name]

    def version(self, spec: TableSpec, day: date | None = None) -> object:
        """Return the table's version token, or that of the given day if the table is partitioned by date."""
        if spec.name not in self._versions:
            self._versions[spec.name] = self.read_versions(spec)
        versions = self._versions[spec.name]
        return versions.get(str(day), versions.get(""))

    def with_table(self, target_spec: TableSpec, rows: DataFrame) -> Books:
        """Return a copy with one table's rows replaced and the version tokens unchanged."""
        return replace(
            self,
            open_table=lambda spec: (
                rows if spec.name == target_spec.name else self.table(spec)
            ),
        )

    def under(self, conventions: Conventions) -> Books:
        return replace(self, conventions=conventions)

    @property
    def snapshots(self) -> DataFrame:
        return self.table(schemas.SNAPSHOTS)

    @property
    def postings(self) -> DataFrame:
        return self.table(schemas.POSTINGS)

    @property
    def accounts(self) -> DataFrame:
        return self.table(schemas.ACCOUNTS)

    @property
    def currencies(self) -> DataFrame:
        return self.table(schemas.CURRENCIES)

    @property
    def rates(self) -> DataFrame:
        return self.table(schemas.RATES)

    @property
    def chart(self) -> DataFrame:
        return self.table(schemas.CHART)

    def booking_days(self) -> list[date]:
        """Return the distinct posting dates, sorted."""
        return collect_distinct_days(self.postings, "oper_date")
