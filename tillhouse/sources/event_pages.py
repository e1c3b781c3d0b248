"""Parsing for paginated event API responses, stored as one row per request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.documents import STRICT_JSON_OPTIONS, is_json_object
from tillhouse.functions.values import parse

REQUEST_SCHEMA = (
    "request_id bigint, pull_id bigint, page_cursor string, fetched_at timestamp, "
    "http_status int, body string"
)
BODY_SCHEMA = (
    "next string, events array<struct<"
    "event_id: bigint, at: string, kind: string, customer_id: bigint, product_id: bigint>>"
)
HTTP_OK = 200


def _page_failure_reason() -> Column:
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .when(~is_json_object(F.col("body")), "malformed_body")
    )


def get_failed_pages(pages: DataFrame) -> DataFrame:
    """Return requests that have no valid response, with the failure `reason`."""
    return pages.withColumn("reason", _page_failure_reason()).dropna(subset="reason")


def parse_valid_pages(pages: DataFrame) -> DataFrame:
    """Parse valid responses, replacing `body` with the `next` and `events` columns."""
    # `inline` parses the body once; selecting fields individually would parse it once per field.
    body_fields = F.inline(
        F.array(F.from_json("body", BODY_SCHEMA, STRICT_JSON_OPTIONS))
    )
    return (
        pages.filter(_page_failure_reason().isNull())
        .select("*", body_fields)
        .drop("body")
    )


def deliveries(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one typed row per event, with a `reject_reason` if invalid."""
    exploded_df = parse_valid_pages(pages).select(
        "request_id", "fetched_at", F.posexplode("events").alias("position", "event")
    )
    typed_df = exploded_df.select(
        "request_id", "fetched_at", "position", "event.*"
    ).withColumn("event_time", parse(F.col("at"), "timestamp"))
    reason = F.when(F.col("event_id").isNull(), "no_event_id").when(
        F.col("event_time").isNull(), "no_event_time"
    )
    return typed_df.withColumn("reject_reason", reason)
