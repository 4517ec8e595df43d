"""Match orders to inventory and publish the availability reports."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from stayfill.functions.numbers import coalesce_zero
from stayfill.jobs.publish import publish_reports
from stayfill.operators import reports
from stayfill.operators.matching import (
    minimum_availability_per_order,
    nightly_availability,
    aggregate_stay_metrics,
)
from stayfill.operators.ordering import sort_rows
from stayfill.operators.orders import skipped_stays
from stayfill.operators.tables import union_batches
from stayfill.runtime import checkpoint, run_concurrently, checkpoint_to_parquet
from stayfill.sources.csv_files import read_csv

NIGHTLY_REPORT = "nightly_availability"
PER_ORDER_REPORT = "minimum_availability_per_order"
MANIFEST = "manifest"
SUMMARY_MANIFEST = "summary_manifest"

log = logging.getLogger(__name__)


class Match:
    """Checkpointed match results shared across reports, so the nightly rows are aggregated only once."""

    def __init__(self, extract: DataFrame, supply: DataFrame) -> None:
        self.nights = checkpoint_to_parquet(nightly_availability(extract, supply))
        self.figures = checkpoint(aggregate_stay_metrics(self.nights))
        self.per_order, self.overall, self.by_bed_type = run_concurrently(
            extract.sparkSession,
            partial(
                checkpoint,
                minimum_availability_per_order(
                    self.figures, extract, units="least_units"
                ),
            ),
            partial(checkpoint, reports.overall_minimum_availability(self.figures)),
            partial(checkpoint, reports.resort_bedtype_summary(self.figures)),
        )


class _Report(NamedTuple):
    rows: DataFrame
    control_column: str


def _sort_nightly_report(nights: DataFrame) -> DataFrame:
    return sort_rows(nights, reports.NIGHTLY_REPORT_ORDER)


def build_per_order_report(per_order: DataFrame) -> DataFrame:
    """Drop order ids and sort the per-order results, with the lowest availability first within each bed type."""
    return sort_rows(per_order.drop("order_id"), reports.PER_ORDER_REPORT_ORDER)


def publish_nightly_report(
    extract: DataFrame, supply: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the nightly availability and skipped stays reports. Skip the write if there are no nightly rows."""
    nights = checkpoint(nightly_availability(extract, supply))
    skipped = skipped_stays(extract)
    if nights.isEmpty():
        log.warning(
            "No night to report; %d stays were skipped for their dates", skipped.count()
        )
    else:
        publish_reports(
            output_dir,
            {NIGHTLY_REPORT: _sort_nightly_report(nights), "skipped_stays": skipped},
        )
    return nights


def publish_per_order_report(per_order: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the per-order minimum availability report, which is used to generate alerts."""
    per_order = checkpoint(per_order)
    publish_reports(output_dir, {PER_ORDER_REPORT: build_per_order_report(per_order)})
    return per_order


def publish_all_reports(match: Match, output_dir: str) -> DataFrame:
    """Overwrite all nine reports and the KPI tables, and return the manifest."""
    metrics = match.figures
    per_order = match.per_order
    overall = match.overall
    by_bed_type = match.by_bed_type
    resort_minimums = sort_rows(
        reports.resort_overall_minimum_summary(overall), ["resort_min_of_mins"]
    )
    manifest_reports = {
        NIGHTLY_REPORT: _Report(_sort_nightly_report(match.nights), "available_count"),
        "order_availability_summary": _build_resort_report(
            reports.order_availability_summary(metrics), "total_available"
        ),
        "resort_bedtype_summary": _build_resort_report(by_bed_type, "total_available"),
        "resort_availability_analysis": _build_resort_report(
            reports.resort_availability_analysis(metrics), "total_available"
        ),
        "bed_type_analysis": _build_resort_report(
            reports.bed_type_analysis(by_bed_type), "unique_orders"
        ),
        PER_ORDER_REPORT: _Report(build_per_order_report(per_order), "min_available"),
        "resort_minimum_summary": _build_resort_report(
            reports.resort_minimum_summary(per_order), "orders_count"
        ),
        "overall_minimum_availability": _build_resort_report(
            overall, "absolute_min_available"
        ),
        "resort_overall_minimum_summary": _Report(resort_minimums, "total_orders"),
    }
    kpi_reports = {
        "nightly_totals": reports.nightly_totals(metrics),
        "success_rates": reports.success_rates(per_order, overall),
        "risk_distribution": reports.risk_distribution(overall),
    }
    return _publish(
        match, output_dir, manifest_reports, kpi_reports, MANIFEST, "report"
    )


def publish_summaries(match: Match, output_dir: str) -> DataFrame:
    """Overwrite the seven summary reports (shortlists and distributions), and return their manifest."""
    metrics = match.figures
    per_order = match.per_order
    overall = match.overall

    def build_ranked_report(
        df: DataFrame, control_column: str, *group_columns: str
    ) -> _Report:
        return _Report(df.sort(*group_columns, "place"), control_column)

    top_resorts = reports.top_resorts_by_availability(
        reports.resort_availability_analysis(metrics)
    )
    shortlists = reports.problem_and_fillable_orders(per_order)
    manifest_reports = {
        "nightly_report_preview": build_ranked_report(
            reports.nightly_report_preview(match.nights), "available_count"
        ),
        "resort_summary": _build_resort_report(
            reports.resort_summary(metrics), "total_available"
        ),
        "top_resorts_by_availability": build_ranked_report(
            top_resorts, "total_available"
        ),
        "order_result_distributions": build_ranked_report(
            reports.order_result_distributions(per_order), "orders", "dimension"
        ),
        "problem_and_fillable_orders": build_ranked_report(
            shortlists, "min_available", "shortlist"
        ),
        "critical_combinations": _build_resort_report(
            reports.critical_combinations(overall), "unique_orders"
        ),
        "best_combinations": build_ranked_report(
            reports.best_combinations(overall), "absolute_min_available"
        ),
    }
    return _publish(
        match, output_dir, manifest_reports, {}, SUMMARY_MANIFEST, "summary"
    )


def _build_resort_report(df: DataFrame, control_column: str) -> _Report:
    return _Report(
        sort_rows(
            df, [name for name in reports.COMBINATION_KEYS if name in df.columns]
        ),
        control_column,
    )


def _publish(
    match: Match,
    output_dir: str,
    manifest_reports: dict[str, _Report],
    extra_reports: dict[str, DataFrame],
    manifest_name: str,
    name_column: str,
) -> DataFrame:
    """Write all reports, then a manifest with the row count and control total of each of ``manifest_reports``.

    The manifest is computed by reading back the written files. Nothing is written if there are no nightly rows.
    """
    spark = match.nights.sparkSession
    if match.figures.isEmpty():
        log.warning("No night to report; the reports are left as they were")
        return spark.createDataFrame(
            [], f"{name_column} STRING, row_count BIGINT, control_total BIGINT"
        )
    publish_reports(
        output_dir,
        {name: report.rows for name, report in manifest_reports.items()}
        | extra_reports,
    )
    manifest_entries = (
        read_csv(spark, f"{output_dir}/{name}", report.rows.schema).agg(
            lit(name).alias(name_column),
            count("*").alias("row_count"),
            coalesce_zero(F.sum(report.control_column)).alias("control_total"),
        )
        for name, report in manifest_reports.items()
    )
    manifest = checkpoint(union_batches(manifest_entries))
    publish_reports(output_dir, {manifest_name: manifest.coalesce(1)})
    return manifest
