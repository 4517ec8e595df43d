"""Profile the fields, types and first-seen times in the vendor's JSON to detect schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    parse_json,
    substring_index,
    when,
)

from stayfill.operators.captures import UNREADABLE
from stayfill.operators.tables import union_batches
from stayfill.runtime import checkpoint, bind_to_session, with_session_conf

_FILE_COLUMNS = ["file_name", "fetch_timestamp"]
# One pass covers the nesting depth of the vendor's schema. Deeper values are handled by additional passes.
_LEVELS_PER_PASS = 14


def profile_capture_fields(captures: DataFrame) -> DataFrame:
    """Return one row per field path and JSON type in the readable captures, including fields outside the schema.

    A fixed schema cannot describe unknown fields at arbitrary depths, so each file is parsed as a variant and fully
    expanded level by level, without a shuffle. If an object has duplicate keys, the last value is used.
    """
    readable = captures.filter(col("verdict") != UNREADABLE).select(
        *_FILE_COLUMNS, "json_text"
    )
    nodes = with_session_conf(
        readable, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ).select(
        *_FILE_COLUMNS,
        lit("").alias("path"),
        lit(False).alias("is_member"),
        lit(None).cast("string").alias("shape"),
        parse_json("json_text").alias("unopened"),
    )
    pass_counts = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _expand_json_level(nodes)
        pass_counts.append(
            checkpoint(
                nodes.groupBy(*_FILE_COLUMNS, "path", "is_member", "shape").count()
            )
        )
        if pass_counts[-1].filter(isnull("shape")).isEmpty():
            break
        nodes = checkpoint(nodes.filter(isnull("shape")))
    return (
        bind_to_session(union_batches(pass_counts), captures.sparkSession)
        .filter(col("is_member") & isnotnull("shape"))
        .groupBy(
            expr("substring(path, 2)").alias("field_path"),
            _json_type(col("shape")).alias("json_type"),
        )
        .agg(
            F.sum("count").alias("occurrences"),
            count_distinct("file_name").alias("files"),
            F.min("fetch_timestamp").alias("first_seen"),
            F.max("fetch_timestamp").alias("last_seen"),
        )
    )


def _expand_json_level(nodes: DataFrame) -> DataFrame:
    """Record each unexpanded node's type in ``shape`` and add its fields or elements as unexpanded nodes.

    A parent node's type is determined from its first child, so schema inference runs only on leaves.
    """
    children = nodes.sparkSession.tvf.variant_explode_outer(col("unopened").outer())
    child_flags = "CASE WHEN pos IS NULL THEN array(false) WHEN pos = 0 THEN array(false, true) ELSE array(true) END"
    node_type = "CASE WHEN pos IS NULL THEN schema_of_variant(unopened) WHEN key IS NULL THEN 'ARRAY' ELSE 'OBJECT' END"
    return (
        nodes.lateralJoin(children)
        .selectExpr("*", f"explode({child_flags}) AS is_child")
        .selectExpr(
            *_FILE_COLUMNS,
            "if(is_child, path || coalesce('.' || key, '[]'), path) AS path",
            "if(is_child, key IS NOT NULL, is_member) AS is_member",
            f"if(is_child, NULL, coalesce(shape, {node_type})) AS shape",
            "if(is_child, value, NULL) AS unopened",
        )
    )


def _json_type(variant_schema: Column) -> Column:
    type_name = lower(substring_index(variant_schema, "<", 1))
    is_json_type = type_name.isin("object", "array", "string", "boolean")
    return (
        when(is_json_type, type_name)
        .when(type_name == "void", "null")
        .otherwise("number")
    )
