"""Predict which available nights will sell out by the next day, so urgent alerts can be prioritized."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    datediff,
    inline,
    least,
    lit,
    log,
    struct,
    when,
)

from stayfill.functions.beds import BED_FLAGS
from stayfill.functions.dates import is_weekend_night
from stayfill.functions.numbers import coalesce_zero
from stayfill.models.fitting import (
    evaluate_classifier,
    train_classifier,
    with_probability,
)
from stayfill.operators.history import with_adjacent_day
from stayfill.operators.inventory import live_inventory, scraped_between
from stayfill.operators.supply import NIGHT_KEYS
from stayfill.operators.tables import all_not_null
from stayfill.runtime import (
    bind_to_session,
    with_sized_shuffle_partitions,
    checkpoint_to_parquet,
)
from stayfill.schemas import CELL_KEY
from stayfill.sources.csv_files import write_report

MODEL_PATH = "sellout_risk/model"
METRICS_PATH = "sellout_risk/quality"


def _bed_type_stats(flag: str, null_flag: bool) -> Column:
    """Aggregate a night's rows into total units and row statistics for one bed type, or null if no rows match."""
    count = col("available_count")
    is_flagged = col(flag)
    is_included = coalesce(is_flagged, lit(null_flag))
    available_room_type = when(is_flagged & (count > 0), col("room_type_id"))
    units = F.sum(when(is_included, coalesce_zero(count)))
    stats = struct(
        units.alias("units"),
        F.max(when(is_flagged, coalesce_zero(count))).alias("largest_flagged_line"),
        bool_or(when(is_included, is_flagged & (count <= 0))).alias(
            "has_sold_out_line"
        ),
        (F.min(available_room_type) != F.max(available_room_type)).alias(
            "in_several_rooms"
        ),
    )
    return when(units.isNotNull(), stats).alias(flag)


def _build_cell_features(inventory: DataFrame, null_flag: bool) -> DataFrame:
    """Compute total units and inventory row statistics for each cell and scrape date.

    All bed types share one row per night. The aggregates are repartitioned once by resort, which covers both selecting
    the latest run and any window over a cell. Task size thus depends on a resort's calendars, not its raw row count.
    """
    beds = array(
        *(
            struct(lit(bed).alias("bed_type"), f"{flag}.*")
            for flag, bed in BED_FLAGS.items()
        )
    )
    # Keep rows with a null property type or stay date until the latest run is selected: they may be its only rows.
    return (
        live_inventory(inventory)
        .groupBy(col("scrape_date").alias("as_of"), "run_count", *NIGHT_KEYS)
        .agg(*(_bed_type_stats(flag, null_flag) for flag in BED_FLAGS))
        .repartition("resort_id")
        .withColumn(
            "latest_run",
            F.max("run_count").over(Window.partitionBy("resort_id", "as_of")),
        )
        .filter((col("run_count") == col("latest_run")) & all_not_null(NIGHT_KEYS))
        .select("as_of", *NIGHT_KEYS, inline(beds))
        .filter("units IS NOT NULL")
    )


def _features() -> list[Column]:
    units = least(col("units"), lit(30))
    max_row_units = col("largest_flagged_line")
    days_ahead = datediff("stay_date", "as_of")
    scarcity = [log(units), units == 1, max_row_units == 1, max_row_units == 2]
    timing = [log(days_ahead), days_ahead <= 7, is_weekend_night(col("stay_date"))]
    history = [
        col("units_before") > col("units"),
        col("fewest_so_far") <= 0,
        col("fewest_so_far") == 1,
    ]
    # A sellout is more likely when all units come from one room type or from rows with a null bed flag.
    multi_room = col("in_several_rooms")
    composition = [
        max_row_units.isNull(),
        max_row_units <= 0,
        multi_room,
        ~multi_room & col("has_sold_out_line"),
    ]
    return [*scarcity, *timing, *history, *composition]


def predict_sellouts(
    inventory: DataFrame, as_of: date, output_dir: str, null_flag: bool = True
) -> DataFrame:
    """Score the future nights available on scrape date ``as_of``, using a model trained on history up to that date.

    The next day's data provides only the ``sold_out`` label used to evaluate the model.
    """
    scraped = scraped_between(inventory, None, as_of + timedelta(days=1))
    cells = _build_cell_features(
        with_sized_shuffle_partitions(scraped, inventory.count()), null_flag
    )
    samples = checkpoint_to_parquet(
        with_adjacent_day(
            with_adjacent_day(cells, "units_before", -1), "units_after", 1
        )
        .withColumn(
            "fewest_so_far",
            F.min("units").over(Window.partitionBy(*CELL_KEY).orderBy("as_of")),
        )
        .filter(
            (col("units") > 0)
            & (col("stay_date") > col("as_of"))
            & (col("as_of") <= as_of)
        )
        .withColumn("sold_out", col("units_after") <= 0)
    )
    samples = bind_to_session(samples, inventory.sparkSession)
    model_path = f"{output_dir}/{MODEL_PATH}"
    features = _features()
    train_classifier(
        samples.filter(col("as_of") < as_of), features, "sold_out", model_path
    )
    scored = with_probability(
        samples.filter(col("as_of") == as_of), features, "risk", model_path
    )
    write_report(
        evaluate_classifier(scored, "risk", "sold_out"), f"{output_dir}/{METRICS_PATH}"
    )
    return scored.select(*CELL_KEY, "units", "risk", "sold_out")
