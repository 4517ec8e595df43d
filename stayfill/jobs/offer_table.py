"""Maintain the table of current vendor offers."""

from pyspark.sql import DataFrame

from stayfill.operators.offers import get_latest_responses, explode_offers
from stayfill.schemas import REQUEST_KEY
from stayfill.sources.merged_table import MergedTable

CURRENT_OFFERS = "current_offers"


def upsert_current_offers(responses: DataFrame, output_dir: str) -> DataFrame:
    """Upsert a batch of ``filter_valid_responses`` output into the table, and return all current offers.

    Each request is stored as one row with nested offers, so a newer response replaces all of them at once.
    Empty responses are stored too, so a late-arriving older file cannot restore stale offers.
    """
    schema = responses.schema.toNullable().toDDL()
    path = f"{output_dir}/{CURRENT_OFFERS}"
    table = MergedTable(responses.sparkSession, path, schema, REQUEST_KEY)
    table.merge(
        responses,
        lambda existing, batch: get_latest_responses(existing.unionByName(batch)),
    )
    return explode_offers(table.read())
