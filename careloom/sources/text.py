"""CSV and plain-text I/O. Schemas are explicit because inference would parse codes as numbers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from careloom.functions.dates import parse_moment
from careloom.sources.pieces import read_in_pieces
from careloom.sources.storage import check_safe_to_overwrite

# RFC 4180: a quote is escaped by doubling it, and spaces and backslashes are literal characters.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a marker that never occurs in the data, an unquoted empty field is null and "" stays empty.
_NULL_MARKER = "\u0000"

# Cap the file size, because a file with multiline fields is not splittable and is read by one task.
_MAX_ROWS_PER_FILE = 500_000


def read_csv(
    spark: SparkSession,
    location: str,
    schema: str | None,
    header: bool = True,
    separator: str = ",",
    multi_line: bool = False,
    **options,
) -> DataFrame:
    """Read CSV columns by position, or as strings named by the header if there is no schema.

    With ``multi_line``, quoted fields may contain line breaks and each file is read by one task.
    Otherwise Spark splits large files across tasks, unless a scan detects multiline records.
    If ``lineSep`` is not set, Spark also normalizes a file's line endings to LF within fields.
    If it is set to LF, large ``multi_line`` files are first split at record boundaries, so the
    input per task stays bounded regardless of file size.
    """
    multi_line = multi_line or not _has_single_line_records(spark, location, separator)
    options |= {**_CSV_OPTIONS, "sep": separator, "nullValue": _NULL_MARKER}
    reader = spark.read.options(
        **options, header=header, enforceSchema=schema is not None
    )
    df = reader.csv(location, schema, multiLine=multi_line)
    if multi_line and options.get("lineSep") == "\n":
        return read_in_pieces(df, location, header, options)
    return df


def _has_single_line_records(
    spark: SparkSession, location: str, separator: str
) -> bool:
    """Return whether no quoted field spans lines, which makes the files safe to split."""
    separator_re = rf"\Q{separator}\E"
    field_re = rf'(?:"(?:[^"]++|"")*+"|(?!")(?:(?!{separator_re}).)*+)'
    line = F.col("value")
    is_incomplete = line.contains('"') & ~line.rlike(
        rf"(?s)\A{field_re}(?:{separator_re}{field_re})*+\z"
    )
    return spark.read.text(location).filter(is_incomplete).isEmpty()


def read_named_columns(
    spark: SparkSession, location: str, schema: str, **options
) -> DataFrame:
    """Read the schema's columns by header name, ignoring order, case and extra columns."""
    raw_df = read_csv(spark, location, schema=None, **options)
    return raw_df.select(*(_cast_field(field) for field in StructType.fromDDL(schema)))


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    value = raw_value.try_cast(field.dataType)
    if isinstance(field.dataType, TimestampNTZType):
        # A plain cast would discard a time zone offset instead of applying it.
        value = F.coalesce(parse_moment(raw_value), value)
    return value.alias(field.name)


def write_csv(
    df: DataFrame, location: str, header: bool = True, separator: str = ","
) -> None:
    """Write a directory of CSV files with a row limit per file, overwriting existing output."""
    check_safe_to_overwrite(df.sparkSession, location)
    writer = df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer = writer.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE)
    writer.csv(location, mode="overwrite", sep=separator, header=header)


def write_extract(df: DataFrame, location: str, headers: Mapping[str, str]) -> None:
    """Write selected columns as CSV. ``headers`` maps each column name to its output header."""
    write_csv(df.select(*headers).toDF(*headers.values()), location)


def write_lines(lines_df: DataFrame, location: str, line_end: str = "\n") -> None:
    """Write a single-column DataFrame as a directory of text files, overwriting existing output."""
    check_safe_to_overwrite(lines_df.sparkSession, location)
    lines_df.write.mode("overwrite").text(location, lineSep=line_end)
