"""Build alerts for fulfillable orders and render them as notification messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    format_string,
    lit,
    size,
    sort_array,
    struct,
)

from stayfill.functions.beds import bed_label
from stayfill.functions.labels import (
    AVAILABLE,
    clean_property_type,
    escape_html,
    coalesce_text,
)
from stayfill.functions.numbers import rounded_mean
from stayfill.operators.ordering import number_rows
from stayfill.settings import report_time

PAGE_SIZE = 500

# Alert message templates: field labels, subject, headers and footers.
FIELD_LABELS = {
    "vendor": "Vendor",
    "resort": "Resort",
    "arrival": "Arrival",
    "departure": "Departure",
    "property_type": "PropertyType",
    "room_type": "RoomType",
    "bed_type": "BedType",
}
COUNT_LABEL = "Min Availability"
SUBJECT = "Resort Minimum Availability Alert - {total_orders} Orders Found"
TEXT_HEAD = "RESORT MINIMUM AVAILABILITY ALERT (Min Available > 0)\nReport time: {report_time}\n\n"
TEXT_FOOT = "\nThis is an automated report."
HTML_HEAD = (
    "<html><body><h1>Orders that can be filled</h1><dl>"
    "<dt>Report time</dt><dd>{report_time}</dd>"
    "<dt>Resorts</dt><dd>{total_resorts}</dd>"
    "<dt>Orders</dt><dd>{total_orders}</dd>"
    "<dt>Average units on the worst night</dt><dd>{avg_inventory}</dd>"
    "<dt>Most units on the worst night</dt><dd>{max_inventory}</dd>"
    "</dl><table><thead><tr>{headings}</tr></thead><tbody>"
)
HTML_FOOT = "</tbody></table></body></html>"


def alert_rows(order_availability: DataFrame, default_vendor: str) -> DataFrame:
    """Return one alert per order result with at least one unit available on every night."""
    return order_availability.filter(col("min_available") > 0).select(
        coalesce_text(col("vendor"), default_vendor).alias("vendor"),
        "resort",
        "arrival",
        "departure",
        clean_property_type(col("property_type")).alias("property_type"),
        "room_type",
        "bed_type",
        bed_label(col("bed_type")).alias("room_type_description"),
        col("min_available").alias("inventory_count"),
        lit(AVAILABLE).alias("status"),
    )


def alert_totals(alerts: DataFrame) -> DataFrame:
    """Return a single row of summary statistics for the alert message header."""
    return alerts.agg(
        count_distinct("resort").alias("total_resorts"),
        count("*").alias("total_orders"),
        rounded_mean("inventory_count", places=1).alias("avg_inventory"),
        F.max("inventory_count").alias("max_inventory"),
    )


def alert_fragments(alerts: DataFrame) -> DataFrame:
    """Render each alert as an escaped HTML table row and a plain-text block."""
    values = [coalesce_text(col(name).cast("string")) for name in FIELD_LABELS]
    html_template = (
        "<tr>"
        + "<td>%s</td>" * len(values)
        + f"<td><strong>%d</strong></td><td>{AVAILABLE}</td></tr>"
    )
    text_template = (
        "".join(f"{label}: %s\n" for label in [*FIELD_LABELS.values(), COUNT_LABEL])
        + "\n"
    )
    return alerts.select(
        "resort",
        "bed_type",
        "inventory_count",
        format_string(
            html_template, *map(escape_html, values), "inventory_count"
        ).alias("html_row"),
        format_string(text_template, *values, "inventory_count").alias("text_block"),
    )


def alert_digest(
    alerts: DataFrame, run_time: datetime, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate alerts into numbered HTML and plain-text messages of at most ``page_size`` alerts each.

    Pagination keeps each message small enough to send and each group small enough for one task.
    """
    context = {
        **alert_totals(alerts).first().asDict(),
        "report_time": report_time(run_time),
        "headings": "".join(
            f"<th>{label}</th>"
            for label in [*FIELD_LABELS.values(), COUNT_LABEL, "Status"]
        ),
    }

    def render_body(header: str, fragment_field: str, footer: str) -> Column:
        fragments = array_join(col("entries")[fragment_field], "")
        return concat(lit(header.format(**context)), fragments, lit(footer))

    sort_keys = ["resort", "bed_type", "inventory_count", "text_block"]
    return (
        number_rows(alert_fragments(alerts), "position", sort_keys)
        .groupBy(ceil(col("position") / page_size).alias("page"))
        .agg(
            sort_array(
                collect_list(struct("position", "text_block", "html_row"))
            ).alias("entries")
        )
        .select(
            "page",
            size("entries").cast("long").alias("alerts"),
            lit(SUBJECT.format(**context)).alias("subject"),
            lit(context["report_time"]).alias("report_time"),
            render_body(TEXT_HEAD, "text_block", TEXT_FOOT).alias("text_body"),
            render_body(HTML_HEAD, "html_row", HTML_FOOT).alias("html_body"),
        )
    )
