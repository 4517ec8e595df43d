"""Write a job's CSV reports concurrently."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from stayfill.runtime import run_concurrently
from stayfill.sources.csv_files import write_report

log = logging.getLogger(__name__)


def publish_reports(output_dir: str, reports: Mapping[str, DataFrame]) -> None:
    """Write each report to a directory named after it. Writes run concurrently so small ones use idle executors."""
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark,
        *(
            partial(write_report, df, f"{output_dir}/{name}")
            for name, df in reports.items()
        ),
    )
    log.info("Published %s in %s", ", ".join(reports), output_dir)
