"""Queries that validate and flatten the vendor's capture files."""

from pyspark.sql import DataFrame, SparkSession

from stayfill.jobs.capture_extraction import extract_captures, validate_captures
from stayfill.operators import captures, census
from stayfill.runtime import new_scratch_path
from stayfill.settings import DEFAULT_SETTINGS, RunSettings
from stayfill.sources.capture_files import read_capture_folder, write_capture_folder
from stayfill.views import Views


def capture_extraction_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the captures to a staging directory, flatten the files, and summarise each requested stay."""
    staging_dir = new_scratch_path(spark)
    write_capture_folder(Views(spark, data_dir, settings).capture_files, staging_dir)
    files_df = read_capture_folder(spark, staging_dir, pattern="*")
    return extract_captures(
        files_df, output_dir or new_scratch_path(spark), settings.run_time
    )


def capture_validation(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify each capture file as valid, missing a response or invalid, and quarantine the invalid files."""
    files_df = Views(spark, data_dir, settings).capture_files
    return validate_captures(
        files_df, output_dir or new_scratch_path(spark), settings.run_time
    )


def unit_offers(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per offered unit, with its price, discount and full-stay availability."""
    return captures.unit_offers(
        Views(spark, data_dir, settings).captures, settings.run_time
    )


def daily_offers(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per offered unit, night and consumer type."""
    return captures.daily_offers(Views(spark, data_dir, settings).captures)


def consumer_type_availability(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute full-stay availability per consumer type, since the overall count mixes consumer types."""
    return captures.consumer_type_availability(
        Views(spark, data_dir, settings).captures
    )


def extraction_totals(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the files processed and the units extracted from them."""
    return captures.extraction_totals(Views(spark, data_dir, settings).captures)


def top_stays(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top five requested stays by total available units reported by the vendor."""
    return captures.top_stays(
        captures.capture_stay_summary(Views(spark, data_dir, settings).units)
    )


def capture_field_census(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the fields in the vendor's JSON: paths, types, and first and last seen timestamps."""
    return census.profile_capture_fields(Views(spark, data_dir, settings).captures)
