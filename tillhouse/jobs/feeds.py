"""Load partner files from the raw store into silver using each batch's declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import BATCH_COLUMNS, Entity, Field
from tillhouse.functions.values import mask
from tillhouse.jobs import silver
from tillhouse.operators import feeds, versions
from tillhouse.operators.frames import collect_partition_values
from tillhouse.session import run_concurrently
from tillhouse.sources import manifest_documents
from tillhouse.storage import changes
from tillhouse.storage.lake import Lake
from tillhouse.storage.published import PublishedTable
from tillhouse.storage.scratch import ScratchDirectory, materialize

# Feed manifests come from a table; upload manifests are stored next to the data files.
FEED, UPLOAD = "feed", "upload"

# Manifest columns used downstream.
MANIFEST_COLUMNS = [
    *BATCH_COLUMNS,
    "entity",
    "s3_prefix",
    "row_count",
    "files",
    "schema_fields",
]


def admission_table(lake: Lake) -> PublishedTable:
    return lake.table("arrival/admissions")


def extract_uploaded_manifests(lake: Lake, objects: DataFrame) -> DataFrame:
    """Return the first manifest per uploaded batch, storing invalid ones with a reject reason."""
    upload_keys = ["object_key", "modified_at"]
    with ScratchDirectory(lake.spark) as scratch:
        documents = objects.select(*upload_keys, "body").filter(
            manifest_documents.is_manifest()
        )
        parsed_df = scratch.keep(manifest_documents.parse_manifests(documents))
        first_manifests = materialize(
            manifest_documents.get_first_manifest_per_batch(parsed_df)
        )
        missing_date_df = first_manifests.filter(F.isnull("ingest_date")).select(
            *upload_keys, F.lit("no_ingest_date")
        )
        rejected_df = manifest_documents.get_invalid_manifests(parsed_df).union(
            missing_date_df
        )
        changes.append_new(lake.table("rejects/manifests"), rejected_df, upload_keys)
    return first_manifests.dropna(subset="ingest_date").select(MANIFEST_COLUMNS)


def admit_records(
    lake: Lake,
    entity: Entity,
    manifests: DataFrame,
    objects: DataFrame,
    *extra_fields: Field,
) -> DataFrame:
    """Validate the batches, store the results, and return the records of the valid batches.

    `extra_fields` are columns outside the entity's schema that some partners send. They are read
    as is and never fail a batch.
    """
    validation_results = feeds.validate_feed_batches(manifests, objects, entity)
    changes.upsert(admission_table(lake), validation_results, ["batch_id"])
    return feeds.parse_feed_records(
        filter_admitted_manifests(lake, manifests),
        objects,
        entity.extended(*extra_fields),
    )


def filter_admitted_manifests(lake: Lake, manifests: DataFrame) -> DataFrame:
    """Return the manifests whose batch passed its most recent validation."""
    return manifests.join(
        admission_table(lake).read().filter("ok"), "batch_id", "left_semi"
    )


def publish(
    lake: Lake,
    entity: Entity,
    manifests: DataFrame,
    objects: DataFrame,
    *extra_fields: Field,
    channel: str = FEED,
    within: Sequence[str] = versions.PER_DATE,
) -> DataFrame:
    """Publish valid batches to silver and return the stored rows for their ingest dates.

    Only batches that pass validation are overwritten, so other channels can share the table and
    a batch whose files have since been lost keeps its existing rows.
    """
    extended_entity = entity.extended(*extra_fields)
    dates = collect_partition_values(manifests, "ingest_date")
    with ScratchDirectory(lake.spark) as scratch:
        records = scratch.keep(
            admit_records(lake, entity, manifests, objects, *extra_fields)
        )
        delivery = silver.Delivery(channel, filter_admitted_manifests(lake, manifests))
        valid_df = records.filter(~F.col("overlong"))
        published_df, _ = run_concurrently(
            lake.spark,
            lambda: silver.publish(
                lake, extended_entity, valid_df, dates, within, delivery
            ),
            lambda: _quarantine_overlong_records(
                lake, extended_entity, records.filter("overlong"), delivery.batches
            ),
        )
    return published_df


def _quarantine_overlong_records(
    lake: Lake, entity: Entity, overlong_df: DataFrame, manifests: DataFrame
) -> None:
    """Quarantine overlong records. PII may shift into any column, so hash all for PII entities."""
    rejected_df = overlong_df.drop("overlong").withColumn(
        "reject_reason", F.lit("bad_record")
    )
    if entity.is_personal:
        rejected_df = rejected_df.withColumns(
            {name: mask(F.col(name)) for name in entity.columns}
        )
    bad_records_table = lake.table(f"bad_records/{entity.name}")
    changes.upsert(bad_records_table, rejected_df, ["batch_id"], outdated=manifests)
