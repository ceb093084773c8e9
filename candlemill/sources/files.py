"""CSV, JSON and Parquet sources and sinks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, min_by, monotonically_increasing_id
from pyspark.sql.types import StructType

from candlemill.sources import folders
from candlemill.sources.literals import create_empty_df
from candlemill.sources.versions import VersionedFolder

# Use RFC 4180 quoting without trimming to preserve whitespace, quotes and line breaks.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header to a new directory; fail if the directory exists.

    ``single_file`` sends every row through one task, so use it only for small extracts.
    """
    if single_file:
        df = df.repartition(1)
    df.write.options(**CSV_OPTIONS).csv(path, mode="errorifexists")


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV with a header, inferring the schema in an extra pass if none is given.

    The read fails if the header or a value does not match the schema. If no value contains a line
    break, disable ``multi_line`` to make large files splittable across tasks.
    """
    reader = spark.read.options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema="false")
    return reader.csv(
        path, schema=schema, inferSchema=schema is None, multiLine=multi_line
    )


def write_json(df: DataFrame, path: str) -> None:
    """Publish a DataFrame as JSON Lines, superseding the previous version at ``path``."""
    with VersionedFolder(df.sparkSession, path).publish() as version:
        df.write.json(version.path)


def write_json_parts(
    spark: SparkSession, parts: Mapping[str, DataFrame], path: str
) -> None:
    """Atomically publish several named DataFrames as JSON Lines in a single version."""
    with VersionedFolder(spark, path).publish() as version:
        for name, df in parts.items():
            df.write.json(folders.join(version.path, name))


def scan_json(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    part: str | None = None,
    missing_ok: bool = False,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read versioned or unversioned JSON from ``path``, optionally only the named ``part``.

    Unversioned files contain one object or array per line or, with ``multi_line``, a single
    multiline array. If ``multi_line`` is None, an extra pass detects each file's layout. Missing
    data returns an empty DataFrame with ``missing_ok`` and raises an error otherwise. Malformed
    JSON fails the read.
    """

    def read_json(location: str, multi_line: bool) -> DataFrame:
        return spark.read.json(location, schema, mode="FAILFAST", multiLine=multi_line)

    versioned_folder = VersionedFolder(spark, path)
    unversioned_path = folders.join(path, part) if part else path
    if version := versioned_folder.latest():
        return read_json(folders.join(version.path, part or ""), multi_line=False)
    if versioned_folder.is_versioned() or not folders.exists(spark, unversioned_path):
        if missing_ok:
            return create_empty_df(spark, schema)
        raise FileNotFoundError(f"No {part or 'JSON'} has been published in {path}")
    if multi_line is not None:
        return read_json(unversioned_path, multi_line)
    layouts = _detect_json_layouts(spark, unversioned_path)
    multi_line_files = [file for file, is_multi_line in layouts if is_multi_line]
    if len(multi_line_files) in (0, len(layouts)):
        return read_json(unversioned_path, multi_line=bool(multi_line_files))
    is_multi_line = col("_metadata.file_path").isin(multi_line_files)
    return (
        read_json(unversioned_path, True)
        .where(is_multi_line)
        .union(read_json(unversioned_path, False).where(~is_multi_line))
    )


def _detect_json_layouts(spark: SparkSession, path: str) -> list[Row]:
    """Return the path and a multiline flag for each file containing a JSON array or object.

    Only lines with an opening bracket or brace are checked; an indented file has few of these.
    A file is multiline if the first such line opens an array without closing it. A file that
    starts with any other line is malformed in either layout.
    """
    line = col("value")
    line_id = monotonically_increasing_id().alias("number")
    opens_array = (line.rlike(r"^\uFEFF?\s*\[") & ~line.rlike(r"\]\s*$")).alias("opens")
    lines_df = spark.read.text(path).where(line.contains("{") | line.contains("["))
    lines_df = lines_df.select(
        "_metadata.file_path", "_metadata.file_block_start", line_id, opens_array
    )
    # Order by one numeric key at a time to get a hash aggregate; a struct key would force a sort.
    blocks = lines_df.groupBy("file_path", "file_block_start")
    first_lines_df = blocks.agg(min_by("opens", "number").alias("opens"))
    return (
        first_lines_df.groupBy("file_path")
        .agg(min_by("opens", "file_block_start"))
        .collect()
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a DataFrame as Parquet, superseding the previous version, and read it back."""
    spark = df.sparkSession
    with VersionedFolder(spark, path).publish() as version:
        df.write.parquet(version.path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(version.path).select(*df.columns)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the Parquet table published at ``path``."""
    return spark.read.parquet(VersionedFolder(spark, path).current().path)
