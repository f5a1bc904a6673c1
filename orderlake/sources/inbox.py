"""Landing directories written by batch jobs and read by streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.session import run_concurrently
from orderlake.sources import files

# The file source skips files older than maxFileAge, which defaults to one week.
_NO_AGE_LIMIT = "36500d"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, reading each file once regardless of its age.

    If the directory is another stream's sink, only committed files are read.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _NO_AGE_LIMIT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_directory(spark, path):
        return reader.parquet(path)
    # The file source needs a glob pattern for a single file or a directory that does not exist yet.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


@dataclass(frozen=True)
class StreamInbox:
    """A landing directory that delivers named batches to a stream exactly once."""

    spark: SparkSession
    path: str
    schema: StructType

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of all existing and future batches."""
        return stream_files(self.spark, self._open(), self.schema)

    def deliver(self, rows: DataFrame, batch_name: str) -> None:
        """Deliver ``rows`` idempotently: reusing a ``batch_name`` resumes or skips that delivery.

        Files are staged once, then moved into place so the stream never reads a partial file.
        """
        staging_dir = f"{self.path}/staged/{batch_name}"
        if not files.exists(self.spark, f"{staging_dir}/_STAGED"):
            rows.select(*self.schema.names).write.parquet(staging_dir, mode="overwrite")
            files.create_marker(self.spark, f"{staging_dir}/_STAGED")
        delivered_dir = self._open()

        def publish_file(filename: str) -> None:
            files.move(
                self.spark, f"{staging_dir}/{filename}", f"{delivered_dir}/{filename}"
            )

        run_concurrently(self.spark, publish_file, files.names(self.spark, staging_dir))

    def _open(self) -> str:
        delivered_dir = f"{self.path}/delivered"
        files.make_directory(self.spark, delivered_dir)
        return delivered_dir
