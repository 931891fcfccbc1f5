"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.errors import IncompleteTransferError
from ledgerhouse.sources.scratch import is_local_mode

URL_SETTING = "spark.ledgerhouse.jdbc.url"
CONNECTIONS_SETTING = "spark.ledgerhouse.jdbc.connections"
CONNECTIONS = 4
BATCH_SIZE = 1000
WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database that is reachable from all executors.

    properties: additional JDBC options, such as `user` and `password`.
    max_connections: the maximum number of tasks connected to the database at once.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = CONNECTIONS

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Configure a database from `spark.ledgerhouse.jdbc.url` and the `spark.ledgerhouse.jdbc.connections` limit.

        If no URL is set, a local session falls back to an empty schema in an in-memory Derby database, which is
        visible only to its own process.
        """
        max_connections = int(spark.conf.get(CONNECTIONS_SETTING, str(CONNECTIONS)))
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url, max_connections=max_connections)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        url = f"jdbc:derby:memory:ledgerhouse;create=true;user=run_{uuid.uuid4().hex}"
        return cls(spark, url, max_connections=max_connections)

    def replace_table(self, table: str, rows: DataFrame) -> None:
        """Atomically overwrite a table with `rows`, creating it with a matching schema if it doesn't exist.

        The rows are written to a staging table and then replace the old ones in a single transaction, so a failure
        leaves the old rows intact. Each task commits independently, so a task that fails just after its commit
        inserts duplicates on retry. A row count check on the staging table detects this and the transfer is retried.
        """
        expected_count = rows.count()
        for _ in range(WRITE_ATTEMPTS):
            staging = f"{table}_{uuid.uuid4().hex[:8]}"
            self._write(rows.limit(0), staging, "errorifexists")
            try:
                self._write(rows, staging, "append")
                (staged_count,) = self._read(
                    f"(SELECT COUNT(*) AS staged FROM {staging}) counted"
                ).first()
                if staged_count == expected_count:
                    self._write(rows.limit(0), table, "ignore")
                    target_names = {
                        name.lower(): name for name in self._read(table).columns
                    }
                    columns = ", ".join(
                        f'"{target_names.get(name.lower(), name)}"'
                        for name in rows.columns
                    )
                    self._transact(
                        f"DELETE FROM {table}",
                        f"INSERT INTO {table} ({columns}) SELECT * FROM {staging}",
                    )
                    return
            finally:
                self._transact(f"DROP TABLE {staging}")
        raise IncompleteTransferError(
            f"{staged_count} rows arrived instead of {expected_count}; {table} keeps its old rows"
        )

    def read_table(
        self,
        table: str,
        partition_column: str | None = None,
        boundaries: Sequence[int] = (),
    ) -> DataFrame:
        """Read the whole table, optionally range-partitioned on an integer column at the given `boundaries`."""
        if not boundaries:
            return self._read(table)
        column = f'"{partition_column}"'
        bounds = sorted(set(boundaries))
        predicates = [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *(
                f"{column} >= {lower} AND {column} < {upper}"
                for lower, upper in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]
        return self._read(table, predicates)

    def even_splits(self, rows: DataFrame, column: str) -> list[int]:
        """Return boundaries that split an integer column into roughly equal partitions, one per connection."""
        probabilities = [
            i / self.max_connections for i in range(1, self.max_connections)
        ]
        return [
            int(quantile)
            for quantile in rows.approxQuantile(column, probabilities, 0.01)
        ]

    def _read(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        # Without a fetch size, some JDBC drivers buffer a task's entire result set in memory.
        properties = {"fetchsize": str(BATCH_SIZE), **self.properties}
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        writer = rows.write.options(
            batchsize=BATCH_SIZE, numPartitions=self.max_connections
        )
        writer.jdbc(self.url, table, mode=mode, properties=dict(self.properties))

    def _transact(self, *statements: str) -> None:
        """Execute SQL statements in a single database transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()
