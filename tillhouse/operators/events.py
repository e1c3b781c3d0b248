"""Transformations for customer events and the paginated API pulls that fetch them.

`pages` holds the raw page requests. `deliveries` comes from `sources.event_pages`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.logic import holds
from tillhouse.functions.sizing import integer_divide
from tillhouse.functions.times import hours_between
from tillhouse.operators import graphs
from tillhouse.policy import EVENT_LATENESS_HOURS
from tillhouse.sources import event_pages
from tillhouse.storage.scratch import materialize

PAGE_KEY = ["pull_id", "page_cursor"]
EVENT_VALUE_COLUMNS = ["event_time", "kind", "customer_id", "product_id"]

# Request IDs are unique, so this limits the number of pages sorted in one window partition.
REQUESTS_PER_BLOCK = 100_000


def delivery_struct() -> Column:
    """Build a struct of the delivery columns that sorts in fetch order."""
    return F.struct("fetched_at", "request_id", "position", *EVENT_VALUE_COLUMNS)


def get_latest_events(deliveries: DataFrame) -> DataFrame:
    """Deduplicate events, returning the latest delivery and the delivery count for each."""
    latest_df = deliveries.groupBy("event_id").agg(
        F.max(delivery_struct()).alias("last"), F.count("*").alias("deliveries")
    )
    return latest_df.select(
        "event_id",
        *(f"last.{name}" for name in [*EVENT_VALUE_COLUMNS, "request_id"]),
        F.to_date("last.fetched_at").alias("ingest_date"),
        "deliveries",
    )


def is_late() -> Column:
    return hours_between("event_time", "fetched_at") > EVENT_LATENESS_HOURS


def count_hourly_customer_events(events: DataFrame) -> DataFrame:
    """Count events per hour, kind and customer.

    This is the coarsest grain that still supports distinct customer counts.
    """
    return events.groupBy(
        F.date_trunc("hour", "event_time").alias("hour_start"),
        F.coalesce("kind", F.lit("unknown")).alias("kind"),
        "customer_id",
    ).agg(F.count("*").alias("events"))


def aggregate_hourly_counts(customer_event_counts: DataFrame) -> DataFrame:
    return customer_event_counts.groupBy("hour_start", "kind").agg(
        F.sum("events").alias("events"),
        F.count_distinct("customer_id").alias("customers"),
    )


def follow_pull_cursors(pages: DataFrame) -> DataFrame:
    """Traverse each pull's cursors from its first page and report its outcome and resume cursor."""
    chains = materialize(_merge_page_chains(_get_latest_responses(pages)))
    chain_heads = chains.select(
        "pull_id",
        F.col("page_cursor").alias("next"),
        F.col("stretch").alias("successor"),
    )
    nodes = chains.join(chain_heads, ["pull_id", "next"], "left").select(
        "stretch", F.coalesce("successor", "stretch"), F.col("page_cursor").isNull()
    )
    reachable_chains = chains.join(
        graphs.find_reachable_nodes(nodes).toDF("stretch"), "stretch", "left_semi"
    )

    fetched_counts = chains.groupBy("pull_id").agg(
        F.sum("pages").alias("pages_fetched")
    )
    progress = reachable_chains.groupBy("pull_id").agg(
        F.sum("pages").alias("pages_walked"), F.sum("events").alias("events_seen")
    )
    pulls = (
        pages.select("pull_id")
        .distinct()
        .join(fetched_counts, "pull_id", "left")
        .join(progress, "pull_id", "left")
        .join(_find_resume_cursors(reachable_chains), "pull_id", "left")
        .fillna(0, ["pages_fetched", "pages_walked", "events_seen"])
    )
    is_complete = (F.col("pages_walked") > 0) & F.col("resume_cursor").isNull()
    outcome = (
        F.when(is_complete, "complete")
        .when(F.col("revisited"), "loop")
        .otherwise("broken")
    )
    return pulls.select(
        "pull_id",
        outcome.alias("outcome"),
        "resume_cursor",
        "pages_walked",
        "events_seen",
        (F.col("pages_fetched") - F.col("pages_walked")).alias("pages_unreached"),
    )


def _get_latest_responses(pages: DataFrame) -> DataFrame:
    """Return each page's latest valid response and in-degree (pages whose `next` points to it)."""
    event_count = F.zeroifnull(F.array_size("events")).alias("events")
    responses = materialize(
        event_pages.parse_valid_pages(pages)
        .groupBy(*PAGE_KEY)
        .agg(
            F.max(F.struct("fetched_at", "request_id", "next", event_count)).alias(
                "last"
            )
        )
        .select(*PAGE_KEY, "last.*")
    )
    by_next_cursor = responses.groupBy("pull_id", F.col("next").alias("page_cursor"))
    return responses.join(
        by_next_cursor.agg(F.count("*").alias("ways_in")), PAGE_KEY, "left"
    )


def _merge_page_chains(responses: DataFrame) -> DataFrame:
    """Merge consecutively fetched pages into chains whose only entry point is the first page.

    A healthy pull collapses to a single chain, which minimizes the work for pointer doubling.
    """
    block = integer_divide(F.col("request_id"), REQUESTS_PER_BLOCK)
    request_window = Window.partitionBy("pull_id", "block").orderBy("request_id")
    is_consecutive = F.lag("next").over(request_window) == F.col("page_cursor")
    return (
        responses.withColumn("block", block)
        .withColumn("starts", ~holds(is_consecutive & (F.col("ways_in") == 1)))
        .withColumn(
            "stretch",
            F.max(F.when(F.col("starts"), F.col("request_id"))).over(request_window),
        )
        .groupBy("pull_id", "block", "stretch")
        .agg(
            F.min_by("page_cursor", "request_id").alias("page_cursor"),
            F.max_by("next", "request_id").alias("next"),
            F.count("*").alias("pages"),
            F.sum("events").alias("events"),
        )
    )


def _find_resume_cursors(reachable_chains: DataFrame) -> DataFrame:
    """Find where each traversal stopped: the only cursor with more references than responses."""
    unpivoted_df = reachable_chains.unpivot(
        "pull_id", ["page_cursor", "next"], "role", "resume_cursor"
    ).dropna()
    cursor_counts = unpivoted_df.groupBy("pull_id", "resume_cursor").agg(
        F.count_if(F.col("role") == "next").alias("asked"),
        F.count_if(F.col("role") == "page_cursor").alias("answered"),
    )
    return cursor_counts.filter(F.col("asked") > F.col("answered")).select(
        "pull_id", "resume_cursor", (F.col("answered") > 0).alias("revisited")
    )
