"""Read and write named Parquet tables, each stored in a data directory as the file or directory ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grandstand.sources.markers import exists
from grandstand.sources.schemas import TABLE_SCHEMAS, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_with_inferred_schemas(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables with schemas inferred from their files, for profiling jobs."""
    return {name: spark.read.parquet(table_path(data_dir, name)) for name in names}


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table of JSON text so that parsing uses every core.

    JSON compresses so well and so unevenly that one file split can hold most of the parsing work. A table with
    several splits per core absorbs this skew and is not shuffled. The first column must be the row ID.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= 2 * num_cores:
        return df
    return df.repartition(num_cores, df.columns[0])


def read_json_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the feed or a crawl log, partitioned for JSON parsing."""
    return repartition_for_parsing(read_table(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream, in order of arrival."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only through a glob, hence the braces.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def overwrite_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Overwrite the entire Parquet directory at ``path`` with ``df``."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )


def store(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet directory at ``path`` with ``df`` and read it back."""
    overwrite_parquet(df, path, partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet directory at ``path``, or return an empty DataFrame if it does not exist."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Overwrite the catalog table ``name`` with ``df``, stored as Parquet under ``path``, and read it back."""
    df.write.saveAsTable(name, format="parquet", mode="overwrite", path=path)
    return df.sparkSession.table(name)


def publish_to_database(
    df: DataFrame,
    name: str,
    url: str,
    properties: Mapping[str, str] | None = None,
    max_connections: int = 16,
) -> None:
    """Overwrite a database table with ``df``, using a limited number of JDBC connections."""
    options = {"numPartitions": str(max_connections), **(properties or {})}
    df.write.jdbc(url, name, mode="overwrite", properties=options)
