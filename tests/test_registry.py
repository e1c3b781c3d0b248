"""Tests for the batch registry and the watermarks derived from it."""

from __future__ import annotations

from datetime import UTC

import pytest

from tests.support import at, make_df, values
from tillhouse.entities import RETAIL
from tillhouse.jobs import maintenance, watermarks
from tillhouse.sources.manifest_documents import TABLE_SCHEMA


@pytest.fixture
def batches(spark):
    return lambda *ids: make_df(
        spark, "batch_id string, entity string", [(i, "orders") for i in ids]
    )


def test_batch_stage_never_regresses(lake, batches):
    for stage in ("LANDED", "VALIDATED", "LANDED"):
        lake.registry.mark(batches("b1"), stage)
    assert lake.registry.get("b1", "orders").stage == "VALIDATED"
    assert lake.registry.is_done("b1", "orders", "LANDED")
    assert not lake.registry.is_done("b1", "orders", "TRANSFORMED")
    assert not lake.registry.is_done("unknown", "orders", "LANDED")


def test_rejects_unknown_stage(lake, batches):
    with pytest.raises(ValueError, match="SHIPPED"):
        lake.registry.mark(batches("b1"), "SHIPPED")


def test_only_unfinished_batches_are_resumed(lake, batches):
    lake.registry.mark(batches("open", "done", "bad"), "TRANSFORMED")
    lake.registry.mark(batches("done"), "LOADED")
    lake.registry.mark(batches("bad"), "QUARANTINED")
    assert lake.registry.open_batch("orders").batch_id == "open"
    pending_df = lake.registry.with_next_stage(batches("open", "done", "bad", "new"))
    assert values(pending_df, "batch_id", "next_stage") == [
        ("new", "LANDED"),
        ("open", "DQ_PASSED"),
    ]
    lake.registry.mark(batches("open"), "LOADED")
    assert lake.registry.open_batch("orders") is None


def test_registry_compaction_preserves_all_log_entries(lake, batches):
    for stage in ("LANDED", "LANDED", "VALIDATED"):
        lake.registry.mark(batches("b1", "b2"), stage)
    log_entries = values(lake.registry.log())
    maintenance.compact_logs(lake)
    assert values(lake.registry.log()) == log_entries
    assert len(lake.registry.log().inputFiles()) == 1


def test_watermark_advances_only_after_gold_load_and_never_regresses(
    spark, lake, batches
):
    def advance_watermark(batch_id: str, ceiling: str) -> list:
        feed = {"source_name": "shop", "entity": "orders", "load_type": "incremental"}
        manifest = feed | {"batch_id": batch_id, "ceiling_used": f"{ceiling} 00:00:00"}
        control_df = watermarks.advance_watermarks(
            lake, make_df(spark, TABLE_SCHEMA, [manifest])
        )
        return values(control_df, "watermark", "batches_ahead")

    assert advance_watermark("recent", "2026-03-10") == [(None, 1)]
    assert watermarks.extraction_start(lake, "shop", RETAIL) is None
    lake.registry.mark(batches("recent", "old"), "LOADED")
    assert advance_watermark("recent", "2026-03-10") == [(at("2026-03-10"), 0)]
    assert advance_watermark("old", "2026-03-01") == [(at("2026-03-10"), 0)]
    assert watermarks.extraction_start(lake, "shop", RETAIL) == at(
        "2026-03-09"
    ).replace(tzinfo=UTC)
