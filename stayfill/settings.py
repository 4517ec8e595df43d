"""Run parameters. Jobs never read the system clock, so any date can be replayed."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

REPORT_TIMEZONE = "America/New_York"


@dataclass(frozen=True)
class RunSettings:
    """Parameters for a single pipeline run.

    Attributes:
        as_of: The scrape date whose inventory is treated as current.
        run_time: The run's start time as a naive UTC datetime, used to timestamp outputs.
        status_id: The status ID of open orders that still need a unit.
        vendor_id: The ID of the vendor whose resorts are monitored.
        default_vendor: The fallback name shown in alerts when the vendor name is missing.
        null_inventory_flag: The default for null bed flags in inventory records. True can overstate supply.
    """

    as_of: date
    run_time: datetime
    status_id: int = 34
    vendor_id: int = 2
    default_vendor: str = "Primary Vendor"
    null_inventory_flag: bool = True

    @property
    def yesterday(self) -> date:
        """The day before ``as_of``."""
        return self.as_of - timedelta(days=1)


# The business date that the named queries replay when no settings are provided.
DEFAULT_SETTINGS = RunSettings(
    as_of=date(2026, 3, 11), run_time=datetime(2026, 3, 11, 21, 0)
)


def format_run_timestamp(run_time: datetime) -> str:
    """Format the run time for use in directory names."""
    return run_time.strftime("%Y%m%d_%H%M%S")


def report_time(run_time: datetime) -> str:
    """Format the run time in US Eastern time for display in alerts."""
    return (
        run_time.replace(tzinfo=UTC)
        .astimezone(ZoneInfo(REPORT_TIMEZONE))
        .strftime("%Y-%m-%d %H:%M:%S (ET)")
    )
