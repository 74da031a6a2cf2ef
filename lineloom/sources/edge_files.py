"""Read and write edge exports as CSV files with upper-case headers.

An unquoted empty field is null and a quoted one is the empty string. Whitespace is preserved, and
quoted fields may contain line breaks.
"""

import csv
import re
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    col,
    collect_list,
    concat,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    replace,
    size,
    split,
)
from pyspark.sql.types import StringType, StructField, StructType

from lineloom.errors import ValidationError
from lineloom.schemas import EDGE_EXTRACTS_SCHEMA, EXPORT_COLUMNS, OPTIONAL_EDGE_COLUMNS
from lineloom.scratch import materialize
from lineloom.sources.literals import create_empty_df

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ROWS_PER_FILE = 1_000_000
FILE_ROW_SCHEMA = f"{EDGE_EXTRACTS_SCHEMA}, source_file string, malformed_record string"


def write_edge_files(exports: DataFrame, folder: str) -> None:
    """Write edges to a new folder. Files are kept small because multiline CSV is not splittable."""
    renamed_df = exports.toDF(*map(str.upper, exports.columns))
    writer = renamed_df.write.options(**CSV_OPTIONS).option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    writer.csv(folder, timestampFormat=TIME_FORMAT)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the non-empty files in a folder as ``source_file`` paths, without opening them."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select(col("_metadata.file_path").alias("source_file"))


def read_edge_files(files: DataFrame) -> DataFrame:
    """Read each listed ``source_file`` using its own header and the declared column types.

    Each row includes its source file. Rows that do not match the header or types keep their raw
    text in ``malformed_record``. Paths are collected to the driver, as Spark needs them to plan
    the read.

    Raises:
        ValidationError: if a header is missing a required column or has a duplicate column.
    """
    spark, dfs = files.sparkSession, []
    if paths := [path for (path,) in files.select("source_file").collect()]:
        headers = materialize(_first_lines(spark, paths))
        _validate_headers(headers)
        for line, group_paths in (
            headers.groupBy("line").agg(collect_list("source_file")).collect()
        ):
            header = [name.lower() for name in next(csv.reader([line]))]
            dfs.append(_read_layout(spark, group_paths, header))
    return reduce(DataFrame.unionByName, dfs, create_empty_df(spark, FILE_ROW_SCHEMA))


def _get_glob_escaped_paths(files: list[str]) -> list[str]:
    """Decode file URIs and escape glob characters so that Spark reads them as literal paths."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files]


def _first_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """Return the first ``line`` of each ``source_file``."""
    lines = spark.read.text(_get_glob_escaped_paths(files))
    return (
        lines.withColumn("position", monotonically_increasing_id())
        .filter(col("_metadata.file_block_start") == 0)
        .groupBy(col("_metadata.file_path").alias("source_file"))
        .agg(min_by("value", "position").alias("line"))
    )


def _validate_headers(headers: DataFrame) -> None:
    header_columns = split(lower(replace("line", lit('"'))), ",")
    required_columns = [
        name for name in EXPORT_COLUMNS if name not in OPTIONAL_EDGE_COLUMNS
    ]
    checks = {
        "lacks": array_except(lit(required_columns), header_columns),
        "repeats": F.filter(
            lit(EXPORT_COLUMNS),
            lambda name: size(array_remove(header_columns, name))
            < size(header_columns) - 1,
        ),
    }
    invalid = (
        headers.withColumns(checks)
        .filter(size(concat(*checks)) > 0)
        .drop("line")
        .first()
    )
    for check in checks:
        if invalid and invalid[check]:
            columns = ", ".join(invalid[check])
            raise ValidationError(
                f"the header of {invalid.source_file} {check} {columns}"
            )


def _read_layout(spark: SparkSession, files: list[str], header: list[str]) -> DataFrame:
    """Read CSV files that share the same header."""
    schema = StructType.fromDDL(FILE_ROW_SCHEMA)
    fields = [
        (
            schema[name]
            if name in EXPORT_COLUMNS
            else StructField(f"extra_{index}", StringType())
        )
        for index, name in enumerate(header)
    ]
    # With the default nullValue (the empty string), Spark would read quoted empty fields as null.
    null_sentinel = uuid.uuid4().hex
    df = (
        spark.read.schema(StructType([*fields, schema["malformed_record"]]))
        .options(**CSV_OPTIONS, multiLine="true", nullValue=null_sentinel)
        .csv(
            _get_glob_escaped_paths(files), columnNameOfCorruptRecord="malformed_record"
        )
        .withColumn("source_file", col("_metadata.file_path"))
    )
    return df.to(schema)
