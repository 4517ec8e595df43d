"""Bucketed Parquet directories (one file per hash bucket) that Spark can aggregate and join without a shuffle."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from stayfill.sources.folders import Folder


@contextmanager
def bucketed_table(
    folder: Folder, schema: str, by: Sequence[str], buckets: int
) -> Iterator[str]:
    """Temporarily register a directory as a catalog table, since Spark only supports bucketing through tables.

    The table is external, so its files and any DataFrame that reads them remain valid after it is dropped.
    """
    table = f"stayfill_{uuid.uuid4().hex}"
    layout = f"USING parquet CLUSTERED BY ({', '.join(by)}) INTO {buckets} BUCKETS"
    folder.spark.sql(
        f"CREATE TABLE {table} ({schema}) {layout} LOCATION :path",
        {"path": unquote(folder.uri())},
    )
    try:
        yield table
    finally:
        folder.spark.sql(f"DROP TABLE {table}")
