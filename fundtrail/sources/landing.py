"""Provider files in a landing folder: `<landing>/etf_code=<code>/date_of_pull=<YYYY-MM-DD>/<any name>`.

All readers return the columns of `schema.LANDED_FILES`, so a folder and a table of files are interchangeable.
Filters on fund and date prune folders, and a file is opened only if its body is used. A name that starts with a
dot is not read, so write a file under such a name and rename it when complete. Nor is `_SUCCESS`.
"""

from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from fundtrail import filesystem
from fundtrail.scaling.lineage import materialize
from fundtrail.session import shuffle_partitions

# Read the date as a string so that an invalid partition value produces a null date instead of failing the job.
_SCHEMA = "path string, modificationTime timestamp, length long, content binary, etf_code string, date_of_pull string"
_FUND_FOLDER = "etf_code="
_DATE_FOLDER = "date_of_pull="


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all landed files, one row per file."""
    regular_files = _as_landed_files(
        spark.read.format("binaryFile").schema(_SCHEMA).load(landing_dir)
    )
    return regular_files.union(read_empty_and_hidden_files(spark, landing_dir))


def read_empty_and_hidden_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the files that Spark's readers skip: empty files and those whose name starts with `_`.

    Executors list the fund directories with PyArrow, which must be able to access them.
    """

    def read_skipped_files(uri: str) -> Iterator[dict]:
        arrow_fs, fund_dir = fs.FileSystem.from_uri(
            quote(uri.replace("s3a://", "s3://"), safe="/:@")
        )
        for entry in arrow_fs.get_file_info(fs.FileSelector(fund_dir, recursive=True)):
            fund_part, date_part, name = entry.path.split("/")[-3:]
            is_landed = (
                entry.is_file
                and date_part.startswith(_DATE_FOLDER)
                and name[0] != "."
                and name != "_SUCCESS"
            )
            if is_landed and (not entry.size or name[0] == "_"):
                with arrow_fs.open_input_file(entry.path) as file:
                    yield {
                        "path": entry.path,
                        "modificationTime": entry.mtime,
                        "length": entry.size,
                        "content": file.read(),
                        "etf_code": unquote(fund_part.removeprefix(_FUND_FOLDER)),
                        "date_of_pull": date_part.removeprefix(_DATE_FOLDER),
                    }

    def scan_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["folder"].to_pylist():
                yield from (
                    pa.RecordBatch.from_pylist([file])
                    for file in read_skipped_files(uri)
                )

    root = filesystem.to_absolute_path(spark, landing_dir)
    fund_dirs = [
        f"{root}/{name}"
        for name in filesystem.list_names(spark, root)
        if name.startswith(_FUND_FOLDER)
    ]
    dirs_df = spark.createDataFrame(
        pa.table({"folder": pa.array(fund_dirs, pa.string())})
    )
    num_partitions = min(shuffle_partitions(spark), len(fund_dirs) + 1)
    return materialize(
        _as_landed_files(
            dirs_df.repartition(num_partitions, "folder").mapInArrow(scan_dirs, _SCHEMA)
        )
    )


def stream_landing(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they land, excluding those covered by `read_empty_and_hidden_files`.

    Each path is read once, so a corrected file needs a new name.
    """
    reader = spark.readStream.format("binaryFile").schema(_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files more than a week older than the newest, which is common for copied archives.
    return _as_landed_files(reader.option("maxFileAge", "36500d").load(landing_dir))


def _as_landed_files(files: DataFrame) -> DataFrame:
    raw_date = col("date_of_pull")
    return files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        "etf_code",
        when(raw_date.rlike(r"\A\d{4}-\d\d-\d\d\z"), raw_date.try_cast("date")).alias(
            "date_of_pull"
        ),
        col("modificationTime").alias("landed_at"),
        col("content").cast("string").alias("body"),
    )
