"""Predict the probability that an order converts to a booking, to rank open orders for follow-up."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, floor, when

from stayfill.functions.dates import is_weekend_night, timestamp_ntz_literal
from stayfill.models.fitting import (
    evaluate_classifier,
    fit_group_effects,
    train_classifier,
    with_probability,
    with_group_effect,
)
from stayfill.runtime import checkpoint
from stayfill.sources.csv_files import write_report
from stayfill.sources.tables import write_table

MODEL_PATH = "booking_propensity/model"
SOURCE_EFFECTS_PATH = "booking_propensity/source_effects"
METRICS_PATH = "booking_propensity/quality"

# Values above these limits are more likely data entry errors than real signal.
_MAX_LEAD_WEEKS = 16
_MAX_STAY_NIGHTS = 28


def _features() -> list[Column]:
    """Return feature columns for order source, lead time, length of stay and weekend arrival."""
    lead_weeks = floor(datediff("arrival", col("created_on").cast("date")) / 7)
    nights = datediff("departure", "arrival")
    is_valid_lead = lead_weeks.between(0, _MAX_LEAD_WEEKS)
    is_valid_stay = nights.between(1, _MAX_STAY_NIGHTS)
    return [
        col("source_effect"),
        is_valid_lead,
        when(is_valid_lead, lead_weeks),
        is_valid_stay,
        when(is_valid_stay, nights),
        is_weekend_night(col("arrival")),
    ]


def predict_bookings(
    orders: DataFrame, open_status: int, cutoff_date: date, output_dir: str
) -> DataFrame:
    """Train on closed orders created before ``cutoff_date`` and score orders created on or after it.

    The ``booked`` flag in ``orders`` is a valid label only for closed orders. A scored order's own status and
    bookings are used only for the evaluation report.
    """
    label = when(col("status_id") != open_status, col("booked"))
    examples = checkpoint(orders.withColumn("booked", label))
    is_recent = col("created_on") >= timestamp_ntz_literal(cutoff_date)

    centred_label = col("booked").cast("double") - 0.5
    source_effects = fit_group_effects(
        examples.filter(~is_recent), ["source_id"], centred_label, prior_cases=20
    )
    examples = with_group_effect(
        examples,
        write_table(source_effects, f"{output_dir}/{SOURCE_EFFECTS_PATH}"),
        "source_effect",
    )

    model_path = f"{output_dir}/{MODEL_PATH}"
    train_classifier(examples.filter(~is_recent), _features(), "booked", model_path)
    scored = with_probability(
        examples.filter(is_recent), _features(), "propensity", model_path
    )
    write_report(
        evaluate_classifier(scored, "propensity", "booked"),
        f"{output_dir}/{METRICS_PATH}",
    )
    return scored.select("order_id", "propensity", "booked")
