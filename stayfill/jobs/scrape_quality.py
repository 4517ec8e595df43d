"""Data quality monitoring jobs for the scraper's output."""

from functools import partial

from pyspark.sql import DataFrame

from stayfill.operators.audits import rows_missing_run_keys, scrape_run_audit
from stayfill.operators.sketches import coverage_sketches
from stayfill.runtime import run_concurrently
from stayfill.sources.tables import replace_days, write_table

AUDIT = "scrape_run_audit"
QUARANTINE = "inventory_quarantine"
COVERAGE_SKETCHES = "coverage_sketches"


def audit_scrapes(inventory: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine rows with missing run keys, and write and return the quality metrics of each scrape run."""
    audit, _ = run_concurrently(
        inventory.sparkSession,
        partial(write_table, scrape_run_audit(inventory), f"{output_dir}/{AUDIT}"),
        partial(
            write_table, rows_missing_run_keys(inventory), f"{output_dir}/{QUARANTINE}"
        ),
    )
    return audit


def store_coverage_sketches(inventory: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the coverage sketches for each scrape date in ``inventory``, and return the full sketch table."""
    return replace_days(
        coverage_sketches(inventory), f"{output_dir}/{COVERAGE_SKETCHES}", "scrape_date"
    )
