"""Streaming validation of batches as their manifests arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.jobs import arrival
from tillhouse.session import run_concurrently
from tillhouse.sources.manifest_documents import (
    get_first_manifest_per_batch,
    is_manifest,
    parse_manifests,
    get_invalid_manifests,
)
from tillhouse.storage import changes
from tillhouse.storage.lake import Lake
from tillhouse.streaming.runtime import foreach_batch_sink, run_available_now

UPLOAD_KEY_COLUMNS = ["object_key", "modified_at"]


def validate_arrivals(
    lake: Lake, notifications_df: DataFrame, digests_df: DataFrame
) -> None:
    """Validate each batch in a stream of object notifications once, against its first manifest.

    `digests_df` is the output of `compute_digests` for the landed objects. Processed batches are
    tracked in the registry, not in streaming state, so a manifest may be redelivered at any time.
    """
    rejects_table = lake.table("rejects/manifests")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            lake.spark,
            lambda: arrival.validate_batches(
                lake, get_first_manifest_per_batch(batch_df), digests_df
            ),
            lambda: changes.append_new(
                rejects_table, get_invalid_manifests(batch_df), UPLOAD_KEY_COLUMNS
            ),
        )

    manifests_df = parse_manifests(notifications_df.filter(is_manifest()))
    run_available_now(
        lake, arrival_validation=foreach_batch_sink(lake, manifests_df, process_batch)
    )
