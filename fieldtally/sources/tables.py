"""Read input tables, each stored as a Parquet file or folder named after the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from fieldtally.schemas import TABLE_SCHEMAS, Columns, conform_to_schema, to_ddl
from fieldtally.storage import HadoopPath

# By default a file stream ignores files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"

MAX_BYTES_PER_BATCH = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate it against its declared schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLE_SCHEMAS[name], name
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_wave(spark: SparkSession, data_dir: str, wave: str) -> DataFrame:
    """Read the stored status rows for one wave."""
    return read_table(spark, data_dir, "status_state").filter(col("wave") == wave)


def create_file_stream_reader(
    spark: SparkSession, columns: Columns, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes new files oldest first and never skips late-arriving files."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files with its declared schema. By default, all new files form one micro-batch."""
    return create_file_stream_reader(
        spark, TABLE_SCHEMAS[name], files_per_batch
    ).parquet(_stream_path(spark, data_dir, name))


def stream_table_by_size(
    spark: SparkSession, data_dir: str, name: str, n_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream a table in micro-batches of up to ``n_bytes`` (at least one file), limiting rework after a restart.

    A batch may end in the middle of a day, so use this only for jobs that do not depend on row order.
    """
    reader = create_file_stream_reader(spark, TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", n_bytes
    )
    return reader.parquet(_stream_path(spark, data_dir, name))


def _stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path to stream from. File streams require a folder or glob, so a single file is given as a glob."""
    path = table_path(data_dir, name)
    return (
        f"{data_dir}/{{{name}.parquet}}" if HadoopPath(spark, path).is_file() else path
    )
