"""Vendor API helpers for resort numbers, product ids, request payloads, responses and capture file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    concat,
    floor,
    format_string,
    regexp_replace,
    rtrim,
    transform,
    translate,
    when,
)

from stayfill.functions.dates import format_file_timestamp
from stayfill.functions.nested import parse_json_object
from stayfill.functions.numbers import (
    clamp_non_negative,
    coalesce_zero,
    parse_decimal,
    parse_integer,
    percent,
)

# The id map is stored as spreadsheet floats, which can lose precision at or above this value.
_VENDOR_NUMBER_LIMIT = 1e15

# Product id and availability request formats. Spelling matches the vendor's API.
_PRODUCT_ID_FORMAT = "PI|R%012d"
_REQUEST_BODY_TEMPLATE = (
    '{"productId":"%s","checkInDate":"%s","checkOutDate":"%s","filters":['
    '{"filterType":"include-accessable-units","filterValues":false},'
    '{"filterType":"include-clubpass-resorts","filterValues":"true"}],"purchaseType":false}'
)


def vendor_number(text: Column) -> Column:
    """Parse the vendor's resort number from text such as ``10151.0``; null if invalid or out of range."""
    number = parse_decimal(text)
    return when((number >= 0) & (number < _VENDOR_NUMBER_LIMIT), floor(number))


def product_id(number: Column) -> Column:
    """Format a vendor number as a zero-padded product id. Numbers wider than the padding are not truncated."""
    return when(number.isNotNull(), format_string(_PRODUCT_ID_FORMAT, number))


def build_request_payload(
    product: Column, check_in: Column, check_out: Column
) -> Column:
    """Build the JSON body of an availability request. The sender adds its own account details."""
    return format_string(
        _REQUEST_BODY_TEMPLATE,
        product,
        check_in.cast("string"),
        check_out.cast("string"),
    )


def is_json_object(body: Column) -> Column:
    """Check whether a response body is a single valid JSON object. Error pages and truncated responses fail."""
    return parse_json_object(body).isNotNull()


def is_non_empty_json_object(json_object: Column) -> Column:
    """Check whether a serialized JSON object has at least one key."""
    return json_object.rlike(r'\A\s*\{\s*"')


def is_answer(body: Column) -> Column:
    """Check whether a response body is a valid, non-empty JSON object."""
    return is_json_object(body) & is_non_empty_json_object(body)


def capture_name(
    resort_id: Column,
    resort_name: Column,
    check_in: Column,
    check_out: Column,
    fetched_at: Column,
) -> Column:
    """Build a filesystem-safe file name for an archived API call; null if any component is null."""
    sanitized_name = rtrim(regexp_replace(resort_name, r"[^\p{L}\p{N} _-]", ""))
    parts = [
        resort_id,
        translate(sanitized_name, " ", "_"),
        check_in,
        check_out,
        format_file_timestamp(fetched_at),
    ]
    str_parts = [part.cast("string") for part in parts]
    return when(
        concat(*str_parts).isNotNull(),
        format_string("resort_%s_%s_%s_to_%s_%s.json", *str_parts),
    )


def discount_percentage(full_price: Column, discounted_price: Column) -> Column:
    """Return the discount as a percentage of the full price, or 0 if the full price is null or not positive."""
    # Cast to decimal because subtracting two 64-bit integers can overflow.
    discount = (full_price.cast("decimal(20)") - discounted_price).cast("double")
    return when(full_price > 0, percent(discount, full_price)).otherwise(0.0)


def max_offer_units(offers: Column) -> Column:
    """Return the maximum available unit count across a day's offers, clamped to at least 0."""
    return clamp_non_negative(
        array_max(transform(offers["availableCount"], parse_integer))
    )


def min_units_for_stay(calendar_days: Column) -> Column:
    """Return the minimum available unit count across all days of a stay.

    A day's offers list the same units for different customer types, so each day uses the maximum, not the sum.
    """
    return coalesce_zero(
        array_min(
            transform(
                calendar_days, lambda day: max_offer_units(day["inventoryOfferings"])
            )
        )
    )
