"""Views shared across jobs, exposed as lazy DataFrames over a single data directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stayfill.operators import (
    alerts,
    captures,
    inventory,
    matching,
    offers,
    orders,
    reports,
    requests,
    stays,
    supply,
)
from stayfill.runtime import spread
from stayfill.settings import RunSettings
from stayfill.sources.tables import read_table


@dataclass
class Views:
    """Lazy views that apply operators to input tables. Nothing is computed or persisted until a result is requested."""

    spark: SparkSession
    data_dir: str
    settings: RunSettings

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def listing_units(self) -> DataFrame:
        """Units mapped to each listing of the configured vendor."""
        tables = map(self.table, ["property_mappings", "resorts", "code_lists"])
        return orders.listing_units(*tables, self.settings.vendor_id)

    @cached_property
    def extract(self) -> DataFrame:
        """Open orders, with one row per requested unit."""
        return orders.open_orders(
            self.table("stay_orders"),
            self.listing_units,
            self.table("code_lists"),
            self.settings.status_id,
        )

    @cached_property
    def snapshot(self) -> DataFrame:
        """Inventory rows from each resort's latest scrape run on the as-of date."""
        return inventory.latest_inventory(self.table("inventory"), self.settings.as_of)

    @cached_property
    def supply(self) -> DataFrame:
        """Available units on the as-of date, by resort, property type and night."""
        return supply.supply_on(
            self.table("inventory"),
            self.settings.as_of,
            self.settings.null_inventory_flag,
        )

    @cached_property
    def daily_supply(self) -> DataFrame:
        """Supply for each scrape date."""
        return supply.daily_supply(
            self.table("inventory"), self.settings.null_inventory_flag
        )

    @cached_property
    def nights(self) -> DataFrame:
        """Available units for each night of each open order."""
        return matching.nightly_availability(self.extract, self.supply)

    @cached_property
    def figures(self) -> DataFrame:
        """Stay metrics aggregated from the nightly availability of each open order."""
        return matching.aggregate_stay_metrics(self.nights)

    @cached_property
    def per_order(self) -> DataFrame:
        """Minimum nightly availability for each open order."""
        return matching.minimum_availability_per_order(self.nights, self.extract)

    @cached_property
    def overall(self) -> DataFrame:
        """Minimum availability across requested nights, by resort and bed type."""
        return reports.overall_minimum_availability(self.figures)

    @cached_property
    def alerts(self) -> DataFrame:
        """Alerts for orders that can be filled."""
        return alerts.alert_rows(self.per_order, self.settings.default_vendor)

    @cached_property
    def stays(self) -> DataFrame:
        """Open stays, with one row per order and inventory pool."""
        return orders.open_stays(self.extract)

    @cached_property
    def bottlenecks(self) -> DataFrame:
        """Open stays with their lowest-availability nights."""
        return stays.stay_bottlenecks(self.stays, self.supply)

    @cached_property
    def mapping(self) -> DataFrame:
        """Vendor product ID for each resort."""
        return requests.first_resort_mapping(self.table("resort_id_map"))

    @cached_property
    def candidates(self) -> DataFrame:
        """Candidate vendor requests, both planned and rejected."""
        return requests.candidate_requests(
            self.table("order_demand"), self.table("resort_id_map")
        )

    @cached_property
    def capture_files(self) -> DataFrame:
        """Raw capture files, partitioned across all cores for parallel parsing."""
        return spread(self.table("captures"))

    @cached_property
    def captures(self) -> DataFrame:
        """Parsed and validated capture files."""
        return captures.parse_captures(self.capture_files)

    @cached_property
    def units(self) -> DataFrame:
        """Units offered by the vendor."""
        return captures.explode_units(self.captures)

    @cached_property
    def current_offers(self) -> DataFrame:
        """Units offered in the latest valid response to each request."""
        return offers.explode_offers(
            offers.get_latest_responses(offers.filter_valid_responses(self.captures))
        )
