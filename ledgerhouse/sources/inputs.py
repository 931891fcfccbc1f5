"""Read input tables stored as plain Parquet."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.schemas import TableSpec, ddl


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(ddl(spec.loaded_columns)).parquet(
        f"{data_dir}/{spec.name}.parquet"
    )
