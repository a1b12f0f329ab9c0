"""CSV export that is compatible with other tools and round-trips losslessly."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Quoted fields may contain line breaks, so files are not splittable and each is read by a single task.
_ROWS_PER_FILE = 250_000


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return an RFC 4180 CSV writer that encodes null as an empty field and the empty string as `""`.

    Rows per file are capped. For very wide rows, lower the cap with `spark.sql.files.maxRecordsPerFile`.
    """
    rows_per_file = (
        int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
        or _ROWS_PER_FILE
    )
    return df.write.format("csv").options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for files written by `csv_writer`."""
    return (
        spark.read.format("csv").options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        # With the default nullValue (the empty string), Spark would also read a quoted "" as null.
        .option("nullValue", uuid.uuid4().hex)
        # This defaults to the NUL character, which would then be dropped from quoted fields.
        .option("charToEscapeQuoteEscaping", '"')
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory as CSV files with headers and capped row counts. Nested columns become JSON."""
    csv_writer(
        df.withColumns({f.name: to_json(f.name) for f in _get_nested_fields(df.schema)})
    ).save(path)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `export_csv`, given the schema of the exported DataFrame."""
    nested_fields = _get_nested_fields(schema)
    csv_schema = StructType(
        [StructField(f.name, StringType()) if f in nested_fields else f for f in schema]
    )
    df = csv_reader(spark).schema(csv_schema).load(path)
    return df.withColumns(
        {f.name: from_json(f.name, f.dataType) for f in nested_fields}
    )


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [
        field
        for field in schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
