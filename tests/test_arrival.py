"""Tests for batch validation, quarantine, partner feeds and raw store metadata."""

from __future__ import annotations

import json

import pytest

from tests.support import at, claim, day, make_df, make_objects_df, values
from tillhouse.entities import PRODUCT_BRAND, PRODUCTS
from tillhouse.jobs import arrival, feeds, raw_store
from tillhouse.operators.arrival import compute_digests
from tillhouse.sources.manifest_documents import TABLE_SCHEMA

# Synthetic test files, some deliberately truncated or altered.
BODIES = {
    "good/a": "1\n",
    "good/empty": "",
    "cut/a": "1",
    "cut/extra": "x",
    "altered/a": "2\n",
}
MANIFEST_ENTRIES = {
    "good": [claim("good/a", "1\n"), claim("good/empty", "")],
    "cut": [claim("cut/a", "1\n"), claim("cut/lost", "1\n")],
    "altered": [claim("altered/a", "1\n")],
    "lost": [claim("good/a", "1\n"), claim("lost/a", "1\n")],
}
EXPECTED_REASONS = {
    "good": "ok",
    "cut": "size mismatch on cut/a",
    "altered": "checksum mismatch on altered/a",
    "lost": "missing file lost/a",
    "hollow": "row_count is zero",
}


def manifest(batch_id: str, files: list, **overrides) -> dict:
    s3_prefix = f"s3://bucket/{batch_id}/"
    batch = {
        "batch_id": batch_id,
        "entity": "products",
        "s3_prefix": s3_prefix,
        "files": files,
    }
    return batch | {"row_count": len(files), "arrived_at": at("2026-03-01")} | overrides


@pytest.fixture
def manifests(spark):
    return make_df(
        spark,
        TABLE_SCHEMA,
        [manifest(name, MANIFEST_ENTRIES.get(name, [])) for name in EXPECTED_REASONS],
    )


@pytest.fixture
def objects(spark):
    return make_objects_df(spark, BODIES, "2026-03-01")


def test_each_batch_is_validated_and_logged_once(lake, manifests, objects):
    first_run_df = arrival.validate_batches(lake, manifests, compute_digests(objects))
    second_run_df = arrival.validate_batches(lake, manifests, compute_digests(objects))
    assert dict(values(first_run_df, "batch_id", "reason")) == EXPECTED_REASONS
    assert values(second_run_df, "skipped", "ok") == [(True, None)] * len(
        EXPECTED_REASONS
    )

    log_entries = values(lake.registry.log(), "batch_id", "stage", "detail")
    assert len(log_entries) == len(EXPECTED_REASONS)
    for batch_id, stage, detail in log_entries:
        assert stage == ("VALIDATED" if batch_id == "good" else "QUARANTINED")
        row_count = len(MANIFEST_ENTRIES.get(batch_id, []))
        assert json.loads(detail) == {
            "row_count": row_count,
            "reason": EXPECTED_REASONS[batch_id],
        }


def test_batches_with_any_name_can_be_quarantined(spark, lake):
    names = ["", "../x", "y" * 300]
    objects_df = make_objects_df(
        spark, {f"{name}/a": "1" for name in names}, "2026-03-01"
    )
    manifests_df = make_df(
        spark, TABLE_SCHEMA, [manifest(name, [], entity=name) for name in names]
    )
    arrival.validate_batches(lake, manifests_df, compute_digests(objects_df))
    arrival.quarantine(lake, objects_df)
    assert values(arrival.quarantined(lake), "batch_id", "entity") == list(
        zip(names, names)
    )


def test_feeds_allow_added_and_reordered_columns_but_reject_type_changes(spark, lake):
    required_fields = {
        "product_id": "int",
        "product_category_id": "bigint",
        "product_name": "string",
    }
    batches = {
        "plain": (
            "2026-03-01",
            required_fields,
            "1,5,Ball\nx,5,Bat\n2,5,Net,surplus\n",
        ),
        "branded": (
            "2026-03-02",
            {"product_brand": "string"} | required_fields,
            "Zed,1,6,Ball\n",
        ),
        "retyped": (
            "2026-03-03",
            required_fields | {"product_price": "string"},
            "3,5,Cap,9\n",
        ),
    }
    manifest_rows = [
        manifest(
            name,
            [claim(name, body)],
            ingest_date=day(date),
            schema_fields=[*schema.items()],
        )
        for name, (date, schema, body) in batches.items()
    ]
    objects_df = make_objects_df(
        spark, {name: body for name, (*_, body) in batches.items()}, "2026-03-03"
    )
    feeds.publish(
        lake,
        PRODUCTS,
        make_df(spark, TABLE_SCHEMA, manifest_rows),
        objects_df,
        PRODUCT_BRAND,
    )

    silver_rows = values(
        lake.silver(PRODUCTS).read(), "product_category_id", "product_brand"
    )
    assert silver_rows == [(5, None), (6, "Zed")]
    assert values(lake.rejects(PRODUCTS).read(), "product_name", "reject_reason") == [
        ("Bat", "bad_cast")
    ]
    assert values(lake.table("bad_records/products").read(), "product_name") == ["Net"]
    reject_reasons = values(
        lake.table("arrival/admissions").read().filter("NOT ok"), "reason"
    )
    assert reject_reasons == ["schema change: product_price is string, expected float"]

    empty_objects_df = objects_df.limit(0)
    republished_df = feeds.publish(
        lake, PRODUCTS, make_df(spark, TABLE_SCHEMA, manifest_rows), empty_objects_df
    )
    assert values(republished_df, "product_category_id", "product_brand") == silver_rows


def test_catalogue_retains_and_logs_deleted_folder(spark, lake):
    first_prefix, second_prefix = (
        f"raw/s/orders/ingest_date=2026-03-01/batch_id={n}/" for n in ("01", "02")
    )
    before_df = make_objects_df(
        spark,
        {f"{first_prefix}a.csv": "1\n", f"{second_prefix}a.csv": "1\n"},
        "2026-03-01",
    )
    after_df = make_objects_df(
        spark,
        {f"{second_prefix}a.csv": "1\n", f"{second_prefix}b.csv": "2\n\n3"},
        "2026-03-01",
    )
    for objects_df in (before_df, after_df, after_df):
        catalogue_df = raw_store.refresh_catalogue(lake, objects_df)
    assert values(catalogue_df, "batch_id", "record_count") == [("01", 1), ("02", 3)]
    assert values(lake.table("catalogue/vanished").read(), "batch_id") == ["01"]


def test_ledger_detects_duplicate_content_across_runs(spark, lake):
    received_files = {"raw/s/b.csv": "1\n"}
    raw_store.update_ledger(lake, make_objects_df(spark, received_files, "2026-03-01"))
    received_files |= {"raw/s/a.csv": "1\n", "raw/other/a.csv": "1\n"}
    ledger_df = raw_store.update_ledger(
        lake, make_objects_df(spark, received_files, "2026-03-01")
    )
    assert values(ledger_df, "object_key", "first_key", "is_repeat") == [
        ("raw/other/a.csv", "raw/other/a.csv", False),
        ("raw/s/a.csv", "raw/s/b.csv", True),
        ("raw/s/b.csv", "raw/s/b.csv", False),
    ]
