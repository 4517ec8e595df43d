"""Read and write CSV reports and intermediate files so that strings round-trip unchanged.

Surrounding whitespace, quotes and line breaks are preserved. Null is an empty field, while an empty string is ``""``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    struct,
    trim,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from stayfill.functions.beds import coerce_flag
from stayfill.sources.folders import Folder

_DIALECT = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Multiline CSV files cannot be split across tasks, so limit their size.
    "maxRecordsPerFile": 250_000,
}
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    # Validate the header against the schema instead of relying on column order.
    "enforceSchema": False,
    # Spark reads both an empty field and this sentinel as null. The default (an empty string) would also make "" null.
    "nullValue": "\0null\0",
}


def write_report(rows: DataFrame, path: str) -> None:
    """Overwrite a directory with CSV files, including headers. Sort order is preserved across the part files."""
    output_path = Folder(rows.sparkSession, path).replaceable_path()
    rows.write.options(**_WRITE_OPTIONS).csv(output_path, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, lenient: bool = False
) -> DataFrame:
    """Read CSV files whose header matches ``schema``.

    Malformed values raise an error, or become null if ``lenient``, which suits manually edited files. Boolean
    flags may also be numeric, as in database exports, with NaN for a missing value.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    flag_columns = [field.name for field in fields if field.dataType == BooleanType()]
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in flag_columns else f
            for f in fields
        ]
    )
    df = spark.read.options(**_READ_OPTIONS).csv(
        path, read_schema, mode="PERMISSIVE" if lenient else "FAILFAST"
    )
    parse_flag = coerce_flag if lenient else _parse_flag_strict
    return df.withColumns({name: parse_flag(col(name)) for name in flag_columns})


def _parse_flag_strict(text: Column) -> Column:
    is_missing = lower(trim(coalesce(text, lit("")))).isin("", "nan")
    return coalesce(
        coerce_flag(text),
        when(~is_missing, raise_error(concat(lit("Not a flag: "), text))),
    )


def read_csv_columns(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all columns of a CSV in any order, using the types in ``schema`` and defaulting to string."""
    declared_fields = {field.name: field for field in StructType.fromDDL(schema)}
    header_schema = spark.read.options(**_READ_OPTIONS).csv(path).schema
    return read_csv(
        spark,
        path,
        StructType([declared_fields.get(field.name, field) for field in header_schema]),
    )


def read_export(
    spark: SparkSession,
    path: str,
    schema: str,
    headers: Mapping[str, str] | None = None,
    position: str | None = None,
) -> DataFrame:
    """Read the ``schema`` columns from a manually maintained CSV by header name, ignoring extra columns.

    ``headers`` maps column names to CSV headers where they differ. Missing columns raise an error, and malformed
    values become null. Only the ``position`` column is optional: if absent, it is filled with a sort key that
    reflects the row order in the source files.
    """
    csv_headers = spark.read.options(**_READ_OPTIONS).csv(path).columns
    expected_fields = {
        (headers or {}).get(field.name, field.name): field
        for field in StructType.fromDDL(schema)
    }
    if missing := [
        header
        for header in expected_fields
        if header not in csv_headers and header != position
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    types = {name: field.dataType for name, field in expected_fields.items()}
    read_schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in csv_headers]
    )
    # Spark adds the column index to blank and duplicate headers, which would then fail header validation.
    has_indexed_headers = any(
        name.endswith(str(index)) for index, name in enumerate(csv_headers)
    )
    df = spark.read.options(**_READ_OPTIONS).csv(
        path, read_schema, enforceSchema=has_indexed_headers
    )
    columns = {name: col(f"`{name.replace('`', '``')}`") for name in csv_headers}
    # Each file is read sequentially by a single task, so the generated IDs follow its row order.
    row_order = struct(
        "_metadata.file_path", monotonically_increasing_id().alias("line")
    )
    return df.select(
        *(
            columns.get(name, row_order).alias(field.name)
            for name, field in expected_fields.items()
        )
    )
