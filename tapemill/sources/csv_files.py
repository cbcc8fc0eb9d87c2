"""Lossless round-trip CSV output with a header, and a reader for the staged CSV tape."""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tapemill.sources.folders import escape_glob
from tapemill.sources.tables import SCHEMAS

ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}


def _read_csv(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    # With a nullValue that never occurs, an unquoted empty field is null and a quoted one is an empty string.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex, **options
    )
    return reader.csv(path, mode="PERMISSIVE")


def write_csv(
    df: DataFrame,
    output_dir: str,
    name: str,
    partition_by: Sequence[str] = (),
    single_line: Collection[str] = (),
) -> DataFrame:
    """Overwrite ``<output_dir>/<name>`` with ``df`` as CSV and return the data read back.

    String columns may contain line breaks, which make a file unsplittable on read, so files are capped
    at ``ROWS_PER_FILE`` rows. ``single_line`` lists the columns that never contain a line break. If it
    covers every string column in the files, they are read back as splittable, regardless of size.
    """
    path = f"{output_dir}/{name}"
    writer = df.write.options(
        **_CSV_OPTIONS, partitionOverwriteMode="static", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.partitionBy(*partition_by).csv(path, mode="overwrite", lineSep="\n")
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    multiline = bool(string_columns.difference(single_line, partition_by))
    stored = _read_csv(
        df.sparkSession, escape_glob(path), df.schema, multiLine=multiline, lineSep="\n"
    )
    return stored.select(*df.columns)


def read_csv_fields(
    spark: SparkSession, path: str, fields: StructType, multiline: bool = False
) -> DataFrame:
    """Read the given typed ``fields`` from CSV files; malformed values become null.

    Fields are matched by header name, so extra columns, such as a pandas index, are ignored. A missing
    field, or a file whose header differs from the others, raises an error. Set ``multiline`` if quoted
    fields may contain line breaks.
    """
    fields_by_name = {field.name: field for field in fields}
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    if missing := [name for name in fields_by_name if name not in header]:
        raise ValueError(f"{path} lacks the fields {missing}")
    schema = StructType(
        [fields_by_name.get(name, StructField(name, StringType())) for name in header]
    )
    return _read_csv(
        spark, path, schema, multiLine=multiline, enforceSchema=False
    ).select(*fields_by_name)


def read_staged_tape(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read the nine declared fields of a staged CSV tape using ``read_csv_fields``."""
    return read_csv_fields(
        spark, path, StructType.fromDDL(SCHEMAS["text_trades"]), multiline
    )
