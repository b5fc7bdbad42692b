"""API responses: validation, choice of the response that lands, explosion into documents.

A response is one row ``(payload_id, url, fetched_at, status, body)``.  The body
is parsed once per row with a strict JSON parse; everything else is ordinary
column work, so thousands of responses spread over all executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from saleslake import storage
from saleslake.functions.json import allow_duplicate_keys, array_elements, parse_strict
from saleslake.operators.partitioning import broadcast_if_small


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """One row per response: ``payload_id, url, valid, elements``.

    ``valid`` is true exactly when the call returned 200 and the body is one
    standard JSON array with at least one element (white space around it is
    allowed, nothing else).  Elements are not checked.  ``elements`` is the
    number of top-level elements of a valid body, else NULL.
    """
    allow_duplicate_keys(payloads.sparkSession)
    n = F.size(array_elements(F.col("body")))
    valid = (F.col("status") == 200) & F.coalesce(n > 0, F.lit(False))
    return payloads.select(
        "payload_id",
        "url",
        valid.alias("valid"),
        F.when(valid, n).cast("int").alias("elements"),
    )


def with_validity(payloads: DataFrame) -> DataFrame:
    """The responses with a ``valid`` flag and the parsed ``items`` of valid bodies."""
    allow_duplicate_keys(payloads.sparkSession)
    items = array_elements(F.col("body"))
    valid = (F.col("status") == 200) & F.coalesce(F.size(items) > 0, F.lit(False))
    return payloads.withColumn("items", F.when(valid, items)).withColumn("valid", valid)


def explode_payloads(payloads: DataFrame) -> DataFrame:
    """One row per top-level element of every valid response: ``payload_id, position, element``.

    ``position`` starts at 1 and follows the array order; ``element`` is the
    element as compact JSON text, whether it is an object or not.  Invalid
    responses give no rows.
    """
    checked = with_validity(payloads).where("valid")
    return checked.select(
        "payload_id",
        F.posexplode("items").alias("pos", "item"),
    ).select(
        "payload_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.to_json("item").alias("element"),
    )


def landed_payloads(payloads: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """The valid responses that land: per url, the one fetched last (larger payload_id on ties).

    A retry therefore replaces the earlier attempts of the same url.  The
    choice is made on the small columns only (``max_by`` with map-side partial
    aggregation), and the bodies are then kept with a semi join on payload_id,
    so no body moves through a window, and none is shuffled when the winning
    ids are few enough to broadcast.
    """
    checked = checked if checked is not None else with_validity(payloads)
    winners = storage.materialize(
        checked.where("valid")
        .groupBy("url")
        .agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
    )
    # One id per url: broadcast when the counted number of urls allows, so the
    # bodies are filtered where they are read instead of being shuffled.
    return checked.join(broadcast_if_small(winners, winners.count()), "payload_id", "left_semi")


def rejected_payloads(payloads: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """The responses that fail validation: ``payload_id, url, status, fetched_at``."""
    checked = checked if checked is not None else with_validity(payloads)
    return checked.where(~F.col("valid")).select("payload_id", "url", "status", "fetched_at")


def rejection_reasons(payloads: DataFrame) -> DataFrame:
    """Every rejected response with the first reason it failed validation.

    Reasons, in the order they are checked: ``http_status`` (the call did not
    return 200), ``no_body`` (NULL or empty text), ``not_json`` (not exactly
    one standard JSON value), ``not_array`` (valid JSON but no array) and
    ``empty_array``.  Valid responses give no row.
    """
    allow_duplicate_keys(payloads.sparkSession)
    body = F.col("body")
    items = array_elements(body)
    reason = (
        F.when(F.col("status") != 200, F.lit("http_status"))
        .when(body.isNull() | (body == ""), F.lit("no_body"))
        .when(F.size(items) == 0, F.lit("empty_array"))
        .when(items.isNull() & parse_strict(body).isNull(), F.lit("not_json"))
        .when(items.isNull(), F.lit("not_array"))
    )
    return payloads.select("payload_id", "url", "fetched_at", "status", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
