"""Generic helpers for reshaping and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    only_if: str = "true",
) -> DataFrame:
    """Equi-join in a way that lets Spark split skewed keys in ``facts``. ``only_if`` is an extra SQL join condition.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffles. A side
    that was just grouped by the join keys keeps its partitioning, so all fact rows for a hot key end up in
    one task. Also joining on a hash of the keys forces new shuffles for the join and makes its sorts
    cheap. Spark can still broadcast a side that is small enough.
    """
    fact_types = dict(facts.dtypes)
    lookup_types = dict(lookup.dtypes)
    if any(fact_types[key] != lookup_types[key] for key in keys):
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides to hash alike"
        )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    hash_condition = f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})"
    key_conditions = [f"{key} = {alias}" for key, alias in key_aliases.items()]
    condition = F.expr(" AND ".join([hash_condition, *key_conditions, f"({only_if})"]))
    return facts.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null, in a form that supports predicate pushdown."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def collect_distinct_dates(df: DataFrame, date_column: str | Column) -> list[date]:
    """Collect a column's distinct non-null dates, sorted. Dates have low cardinality, so the list stays small."""
    return sorted(
        value for (value,) in df.select(date_column).distinct().dropna().collect()
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter on it, but does not inline generator output.
    """
    return df.select("*", explode(array(expr)).alias(name))


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), batches)


def conform_columns(
    df: DataFrame, columns: Sequence[str], defaults: Mapping[str, Column]
) -> DataFrame:
    """Select ``columns`` in order, using ``defaults`` for missing ones. Raise if a missing column has no default."""
    missing = [
        name for name in columns if name not in df.columns and name not in defaults
    ]
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")
    return df.select(
        *(
            name if name in df.columns else defaults[name].alias(name)
            for name in columns
        )
    )
