"""Validation and metadata tracking for `landed_files` and `batch_manifests`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS, PRODUCT_BRAND, PRODUCTS, RETAIL
from tillhouse.functions.times import trunc_to_month
from tillhouse.jobs import arrival, feeds, raw_store
from tillhouse.jobs.gold import GoldTable
from tillhouse.operators import manifests
from tillhouse.operators.arrival import compute_digests
from tillhouse.operators.conform import get_valid_rows
from tillhouse.operators.raw_store import find_unlisted_objects
from tillhouse.plans.calendar import MONTH_START, RUN_DATE
from tillhouse.plans.inputs import InputTables, is_supplier_batch
from tillhouse.session import run_concurrently
from tillhouse.sources import manifest_documents
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize


def arrival_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch's files against its manifest and record the result if none exists."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.create(spark, earlier_marks=inputs.table("registry_log"))
    return arrival.validate_batches(
        lake, inputs.manifests(), compute_digests(inputs.table("landed_files"))
    )


def arrival_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the objects of invalid batches from the raw store to quarantine and list them."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.create(spark, earlier_marks=inputs.table("registry_log"))
    objects = inputs.table("landed_files")
    raw_table = lake.table("raw_objects", partition_by=["month"])
    run_concurrently(
        spark,
        lambda: raw_table.replace(
            objects.withColumn("month", trunc_to_month("modified_at"))
        ),
        lambda: arrival.validate_batches(
            lake, inputs.manifests(), compute_digests(objects)
        ),
    )
    arrival.move_to_quarantine(lake, raw_table)
    return compute_digests(arrival.quarantined(lake)).select(
        "batch_id",
        "object_key",
        "entity",
        "quarantine_key",
        "reason",
        "byte_count",
        "checksum",
    )


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed manifest documents into a table, including entries for unreadable ones."""
    return manifest_documents.listed_files(
        InputTables(spark, data_dir).table("landed_files")
    )


def manifest_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each manifest's totals against its file list and count its deliveries."""
    return manifests.check_totals(InputTables(spark, data_dir).manifests())


def arrival_schema_sniff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between declared columns and the entity schema, and flag blocking changes."""
    return manifests.detect_schema_changes(
        InputTables(spark, data_dir).manifests(), RETAIL
    )


def catalog_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the schemas declared by each entity's batches into a single raw schema."""
    return manifests.merge_declared_schemas(InputTables(spark, data_dir).manifests())


def catalog_refresh(
    spark: SparkSession, data_dir: str, first_pass: date = MONTH_START
) -> DataFrame:
    """Catalogue the batch directories as of `first_pass`, then refresh with all objects."""
    lake = Lake.create(spark)
    objects = InputTables(spark, data_dir).table("landed_files")
    raw_store.refresh_catalogue(lake, objects.filter(F.col("modified_at") < first_pass))
    return raw_store.refresh_catalogue(lake, objects).drop("fingerprint")


def file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every received file in the ledger, linking duplicate content to its first copy."""
    objects = InputTables(spark, data_dir).table("landed_files")
    return raw_store.update_ledger(Lake.create(spark), objects).select(
        "object_key", "source_name", "byte_count", "checksum", "first_key", "is_repeat"
    )


def retention_raw(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write the lists of raw objects that are due for archival or expiry."""
    objects = InputTables(spark, data_dir).table("landed_files")
    return raw_store.plan_retention(Lake.create(spark), objects, as_of)


def _load_supplier_feeds(inputs: InputTables) -> tuple[DataFrame, DataFrame]:
    is_product_feed = (F.col("entity") == PRODUCTS.name) & is_supplier_batch()
    feed_manifests = (
        inputs.manifests().filter(is_product_feed).select(feeds.MANIFEST_COLUMNS)
    )
    return materialize(feed_manifests), inputs.table("landed_files")


def feed_silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish supplier product feeds to silver, including the optional brand column."""
    feed_manifests, objects = _load_supplier_feeds(InputTables(spark, data_dir))
    silver = feeds.publish(
        Lake.create(spark), PRODUCTS, feed_manifests, objects, PRODUCT_BRAND
    )
    return silver.select(
        *PRODUCTS.columns, PRODUCT_BRAND.name, "batch_id", "ingest_date"
    )


def feed_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feeds into gold products, adding the brand column, and report each row's action."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.create(spark)
    extended_entity = PRODUCTS.extended(PRODUCT_BRAND)

    def stage_supplier_rows() -> DataFrame:
        records = feeds.admit_records(
            lake, PRODUCTS, *_load_supplier_feeds(inputs), PRODUCT_BRAND
        )
        return materialize(
            get_valid_rows(records.filter(~F.col("overlong")), extended_entity)
        )

    def load_internal_products() -> None:
        GoldTable(lake, PRODUCTS).upsert(inputs.sound(PRODUCTS))

    supplier_rows, _ = run_concurrently(
        spark, stage_supplier_rows, load_internal_products
    )
    gold = GoldTable(lake, extended_entity)
    existing_keys = gold.read().select("product_id", F.lit(True).alias("was_there"))
    gold.upsert(supplier_rows)

    staged_keys = supplier_rows.select(
        "product_id", F.lit(True).alias("was_staged")
    ).distinct()
    action = F.when(F.isnull("was_staged"), "kept").when(F.col("was_there"), "updated")
    return (
        gold.read()
        .join(existing_keys, "product_id", "left")
        .join(staged_keys, "product_id", "left")
        .select(
            *extended_entity.columns,
            "batch_id",
            action.otherwise("inserted").alias("action"),
        )
    )


def _parse_uploaded_manifests(objects: DataFrame) -> DataFrame:
    return manifest_documents.parse_manifests(
        objects.filter(manifest_documents.is_manifest())
    )


def upload_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish uploaded order files, each with a sidecar manifest, to silver."""
    lake = Lake.create(spark)
    objects = InputTables(spark, data_dir).table("landed_files")
    upload_manifests = feeds.extract_uploaded_manifests(lake, objects).filter(
        F.col("entity") == ORDERS.name
    )
    silver = feeds.publish(
        lake, ORDERS, upload_manifests, objects, channel=feeds.UPLOAD
    )
    return silver.select(*ORDERS.columns, "batch_id", "ingest_date")


def unlisted_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw objects not listed in any manifest, before retention deletes them unprocessed."""
    inputs = InputTables(spark, data_dir)
    manifest_columns = ["batch_id", "files"]
    objects = inputs.table("landed_files")
    batch_manifests = inputs.table("batch_manifests").select(manifest_columns)
    is_data = F.col("object_key").startswith("raw/") & ~manifest_documents.is_manifest()
    return find_unlisted_objects(
        objects.filter(is_data),
        batch_manifests.union(
            _parse_uploaded_manifests(objects).select(manifest_columns)
        ),
    )
