"""Edge-case tests for the named queries, using small inputs and hand-calculated results.

All customers and addresses are synthetic test data.
"""

from __future__ import annotations

import json
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, at, claim, day, make_raw_schema, values
from tillhouse.entities import ORDERS, RETAIL
from tillhouse.plans.index import discover_queries
from tillhouse.policy import GB, GOLD_TASK, SILVER_TASK, STAGES
from tillhouse.sources.tables import DECLARED_SCHEMAS


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that runs a named query on the given rows. Omitted tables are empty."""
    schemas = DECLARED_SCHEMAS | {
        f"raw_{entity.name}": make_raw_schema(entity) for entity in RETAIL
    }

    def run_query(name: str, **tables: list):
        for table_name, schema in schemas.items():
            arrow_table = make_arrow_table(schema, tables.get(table_name, ()))
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def march_date_or_time(number: int, time: str | None = None):
    return at(f"2026-03-{number:02} {time}") if time else day(f"2026-03-{number:02}")


def make_task_attempt(
    run_id,
    task,
    start_time,
    end_time,
    state="success",
    number=1,
    on=1,
    kind="scheduled",
    source="s",
):
    """Build a task attempt row for data date `on`, whose run starts at 02:00 the next day."""
    timestamps = (
        time and march_date_or_time(on + 1, time) for time in (start_time, end_time)
    )
    return (
        run_id,
        source,
        kind,
        march_date_or_time(on),
        march_date_or_time(on + 1, "02:00"),
        task,
        number,
        state,
        *timestamps,
    )


def manifest(batch: str, on: int = 1, **claims) -> dict:
    arrival_fields = {
        "ingest_date": march_date_or_time(on),
        "arrived_at": march_date_or_time(on, "02:00"),
    }
    return (
        {"batch_id": batch, "entity": "orders", "source_name": "s"}
        | arrival_fields
        | claims
    )


def mark(batch: str, stage: str, time: str = "03:00", on: int = 1) -> tuple:
    return batch, "orders", stage, None, march_date_or_time(on, time)


def order(key, placed="03-01 10:00", customer=7, batch="b", on=1) -> tuple:
    return key, f"2026-{placed}:00", customer, "PAID", batch, march_date_or_time(on)


def item(
    key, order_id, product=1, quantity="1", subtotal="1", price="1", batch="b", on=1
) -> tuple:
    return (
        key,
        order_id,
        product,
        quantity,
        subtotal,
        price,
        batch,
        march_date_or_time(on),
    )


def make_product(key, category_id) -> tuple:
    return key, category_id, "Ball", None, None, None, "b", march_date_or_time(1)


def make_customer(key, on=1, name="Pat", street=None, city="Town") -> tuple:
    return (
        key,
        name,
        "Doe",
        "pat@example.com",
        None,
        street,
        city,
        None,
        None,
        "b",
        march_date_or_time(on),
    )


def test_stage_budgets_use_first_substring_match_and_measure_from_run_start(ask):
    attempts = [
        make_task_attempt(1, "athena_dq_gate", "02:10", "02:12", "failed"),
        make_task_attempt(1, "athena_dq_gate", "02:20", "02:25:30", number=2),
        make_task_attempt(1, "glue_crawler_ready_land_bronze", "02:00", "02:30"),
        make_task_attempt(
            1, "glue_silver_job", None, None, "upstream_failed", number=0
        ),
        make_task_attempt(1, "glue_silver_done", "02:30", "03:01"),
        make_task_attempt(1, "lambda_arrival_validation_2", "02:05", "02:11"),
    ]
    assert values(ask("sla_stage_budgets", task_runs=attempts).drop("run_id")) == [
        ("athena_dq_gate", 15, 2, 25.5, 10.5, 15.5, 0.5),
        ("glue_crawler_ready_land_bronze", 30, 1, 30, 0, 30, 0),
        ("glue_silver_done", 30, 1, 61, 31, 31, 1),
        ("glue_silver_job", 90, 0, None, None, None, None),
        ("lambda_arrival_validation_2", 10, 1, 11, 1, 6, 0),
    ]


def test_bronze_requires_all_six_entities_and_deadline_is_inclusive(ask):
    bronze_attempts = [
        make_task_attempt(run_id, f"land_bronze_{e.name}", None, "02:40")
        for run_id in (1, 2)
        for e in RETAIL
    ]
    silver_attempts = [
        make_task_attempt(1, SILVER_TASK, None, "03:15:30"),
        make_task_attempt(3, SILVER_TASK, None, None, kind="manual"),
    ]
    report_df = ask(
        "sla_layer_deadlines", task_runs=bronze_attempts[:-1] + silver_attempts
    )
    assert values(
        report_df, "run_id", "layer", "deadline_utc", "ok", "late_minutes"
    ) == [
        (1, "bronze", march_date_or_time(2, "02:40"), True, 0),
        (1, "silver", march_date_or_time(2, "03:15"), False, 0.5),
        (2, "bronze", march_date_or_time(2, "02:40"), False, None),
        (2, "silver", march_date_or_time(2, "03:15"), False, None),
    ]


def test_monthly_sla_is_met_at_exactly_99_percent_of_scheduled_runs_only(ask):
    attempts = [
        make_task_attempt(run_id, GOLD_TASK, None, "04:00") for run_id in range(98)
    ] + [
        make_task_attempt(98, GOLD_TASK, None, "04:00:01"),
        make_task_attempt(99, GOLD_TASK, None, "03:00", "failed"),
        make_task_attempt(100, GOLD_TASK, None, "04:00", kind="backfill"),
        make_task_attempt(101, GOLD_TASK, None, "04:00:01", kind="backfill"),
        (
            102,
            "s",
            "manual",
            day("2026-04-01"),
            at("2026-04-02"),
            GOLD_TASK,
            1,
            "failed",
        ),
    ]
    assert values(ask("sla_monthly_report", task_runs=attempts)) == [
        ("s", march_date_or_time(1), 100, 2, 99, 98, 0.99, 0.98, True, None, 1),
        ("s", day("2026-04-01"), 0, 1, 0, 0, None, None, None, 0.99, 0),
    ]


def test_incidents_require_exceeding_threshold_and_day_takes_highest_severity(ask):
    attempts = [
        make_task_attempt(1, GOLD_TASK, "04:00", "04:30"),
        make_task_attempt(2, GOLD_TASK, "03:29", "04:00", on=4),
    ]
    counts_by_day = {1: 100, 2: 120, 3: 95, 4: 95, 6: 1}
    manifests = [
        manifest(str(on), on, row_count=row_count)
        for on, row_count in counts_by_day.items()
    ]
    log = [mark("2", "QUARANTINED"), mark("4", "QUARANTINED"), mark("4", "QUARANTINED")]
    report_df = ask(
        "sla_incident_severity",
        task_runs=attempts,
        batch_manifests=manifests,
        registry_log=log,
    )
    assert values(report_df.drop("source_name")) == [
        (march_date_or_time(2), "gold_missed", "P1", "P1", "on_call"),
        (march_date_or_time(2), "quarantine", "P3", "P1", "ticket"),
        (march_date_or_time(3), "row_count_delta", "P2", "P2", "on_call"),
        (march_date_or_time(4), "quarantine", "P3", "P3", "ticket"),
        (march_date_or_time(5), "stage_over_budget", "P2", "P2", "on_call"),
    ]


def test_outage_ends_at_first_successful_load_of_same_source(ask):
    attempts = [
        make_task_attempt(1, GOLD_TASK, None, None, "failed"),
        *(
            make_task_attempt(run_id, GOLD_TASK, None, "08:00", kind="manual")
            for run_id in (3, 2)
        ),
        make_task_attempt(4, GOLD_TASK, None, None, "failed", on=2),
        make_task_attempt(5, GOLD_TASK, None, "03:00", on=3),
        make_task_attempt(6, GOLD_TASK, None, None, "failed", source="other"),
    ]
    report_df = ask("sla_recovery_time", task_runs=attempts)
    assert values(
        report_df, "run_id", "recovered_by", "outage_hours", "within_rto"
    ) == [
        (1, 2, 4, True),
        (4, 5, 23, False),
        (6, None, None, False),
    ]


def test_batch_sla_is_26_hours_from_first_arrival(ask):
    manifests = [
        manifest("a"),
        manifest("b"),
        manifest("b", 2),
        manifest("c", 31),
        manifest("d", 30),
    ]
    log = [mark("a", "LOADED", "04:00", 2), mark("b", "LOADED", "04:01", 2)]
    log += [("c", "orders", "LOADED", None, at("2026-04-01 04:01"))]
    report_df = ask(
        "sla_arrival_to_gold_lag", batch_manifests=manifests, registry_log=log
    )
    assert values(report_df, "batch_id", "lag_minutes", "status") == [
        ("a", 1560, "met"),
        ("b", 1561, "late"),
        ("c", 1560, "pending"),
        ("d", 3000, "overdue"),
    ]


def test_order_lag_uses_earliest_load_of_any_version(ask):
    orders = [order(1, "03-01 02:00"), order(1, "03-01 02:00", batch="again", on=5)]
    orders += [
        order(2, "03-01 01:00"),
        order(3, batch="never"),
        order(4, "03-09 00:00"),
    ]
    log = [
        mark("b", "LOADED", "04:00", 2),
        mark("b", "LOADED", on=3),
        mark("again", "LOADED", on=5),
    ]
    assert values(
        ask("sla_order_to_gold_lag", raw_orders=orders, registry_log=log)
    ) == [
        (march_date_or_time(1), 3, 2, 1, 1 / 3, 26.5, 27),
        (march_date_or_time(9), 1, 1, 1, 1, 0, 0),
    ]


def test_watermark_gaps_merge_adjacent_and_nested_windows_and_ignore_unloaded(ask):
    windows = {
        "a": (None, 5),
        "b": (2, 3),
        "c": (5, 6),
        "d": (7, 8),
        "e": (10, 11),
        "open": (8, 10),
    }
    manifests = [
        manifest(batch_id, load_type="incremental")
        | {
            "watermark_used": lower_bound
            and str(march_date_or_time(lower_bound, "00:00"))
        }
        | {"ceiling_used": str(march_date_or_time(upper_bound, "00:00"))}
        for batch_id, (lower_bound, upper_bound) in windows.items()
    ]
    log = [mark(batch_id, "LOADED") for batch_id in "abcde"]
    report_df = ask("watermark_gaps", batch_manifests=manifests, registry_log=log)
    assert values(report_df.drop("source_name", "entity")) == [
        (march_date_or_time(6, "00:00"), march_date_or_time(7, "00:00"), 24, False),
        (march_date_or_time(8, "00:00"), march_date_or_time(10, "00:00"), 48, True),
    ]


def test_registry_updates_break_ties_by_stage_order_and_ignore_stale_entries(ask):
    stages = ["TRANSFORMED", "LANDED", "LANDED", "COMPLETED", "loaded"]
    log = [
        *(mark("a", stage) for stage in stages),
        mark("a", "VALIDATED", "03:01"),
        mark("b", ""),
    ]
    assert values(ask("registry_mark_audit", registry_log=log).drop("entity")) == [
        ("a", 6, 2, 2, 1, 1, ["VALIDATED", "CRAWLED"]),
        ("b", 1, 0, 0, 0, 1, []),
    ]


def test_resumes_most_recently_advanced_open_batch_with_original_ingest_date(ask):
    manifests = [
        *map(manifest, "abc"),
        manifest("b", 2),
        manifest("d", source_name="t"),
    ]
    log = [mark("a", "CRAWLED"), mark("a", "LANDED", "09:00"), mark("b", "DQ_PASSED")]
    log += [mark("c", "LANDED", "09:00"), mark("c", "QUARANTINED"), mark("d", "LOADED")]
    assert values(
        ask("registry_resume_plan", batch_manifests=manifests, registry_log=log)
    ) == [
        (
            "s",
            "orders",
            2,
            "resume",
            "b",
            "DQ_PASSED",
            march_date_or_time(1),
            ["LOADED"],
        ),
        ("t", "orders", 0, "new", None, None, None, list(STAGES)),
    ]


def test_reconciliation_counts_every_row_as_rejected_superseded_or_in_gold(ask):
    orders = [order(1), order(2), order(2), order(None), order(1, batch="later", on=2)]
    manifests = [
        manifest("b", row_count=4),
        manifest("lost", row_count=3, source_name="db-1"),
    ]
    manifests += [manifest("feed", row_count=9, source_name="sftp-1")]
    report_df = ask(
        "batch_reconciliation", raw_orders=orders, batch_manifests=manifests
    )
    assert values(report_df.drop("entity")) == [
        ("b", 4, 4, 1, 2, 1, 0, "balanced"),
        ("later", None, 1, 0, 0, 1, None, "no_count"),
        ("lost", 3, 0, 0, 0, 0, 3, "mismatch"),
    ]


def test_reject_triage_counts_every_violation_and_breaks_ties_lexicographically(ask):
    items = [
        item(1, 1, quantity="x", subtotal=" ", price=""),
        item(2, 1, quantity=" 2.5", batch="c", on=3),
    ]
    assert values(ask("reject_triage", raw_order_items=items * 2).drop("entity")) == [
        (
            "order_item_quantity",
            "unreadable",
            4,
            2,
            march_date_or_time(1),
            march_date_or_time(3),
            " 2.5",
            2,
        ),
        (
            "order_item_subtotal",
            "null_mandatory",
            2,
            1,
            march_date_or_time(1),
            march_date_or_time(1),
            None,
            None,
        ),
    ]


def test_orphan_check_reports_only_direct_foreign_keys_of_current_rows(ask):
    orders = [
        order(1, customer=8),
        order(1, on=2),
        order(2, customer=8, on=3),
        order(3, customer=8, on=2),
    ]
    tables = {
        "raw_customers": [make_customer(7), make_customer(8, name=None)],
        "raw_orders": orders,
    }
    assert values(
        ask("dq_orphan_keys", raw_order_items=[item(5, 2, product=9)], **tables)
    ) == [
        ("order_customer_id", 8, 2, 2, march_date_or_time(2), True),
        ("order_item_product_id", 9, 1, 5, march_date_or_time(1), False),
    ]


def test_row_count_delta_allows_exactly_20_percent_and_flags_empty_day(ask):
    counts_by_day = {1: 5, 2: 4, 3: 5, 5: 1}
    orders = [
        order(key, on=on)
        for on, row_count in counts_by_day.items()
        for key in range(row_count)
    ] * 2
    report_df = ask(
        "dq_row_count_delta", raw_orders=orders, batch_manifests=[manifest("b")]
    )
    expected = [
        (march_date_or_time(3), 5, 4, 0.25, 0.2),
        (march_date_or_time(4), 0, 5, -1, 5),
    ]
    assert values(report_df.drop("source_name", "entity")) == expected


def test_masking_protects_email_column_but_not_email_in_street_column(ask):
    customers = [
        make_customer(1, street="c/o a@b"),
        make_customer(1, on=2, street="@ the corner"),
    ]
    report_df = ask("pii_scan", raw_customers=customers)
    assert values(report_df.filter("exposed + hash_like > 0")) == [
        ("bronze", "customer_email", 2, 0, 2, 2, False),
        ("bronze", "customer_street", 2, 0, 1, 1, False),
        ("gold", "customer_email", 1, 1, 0, 0, False),
        ("silver", "customer_email", 2, 2, 0, 0, False),
        ("silver", "customer_street", 2, 0, 1, 1, True),
    ]


def test_units_are_additive_across_rollup_levels_but_order_counts_are_not(ask):
    report_df = ask(
        "category_movement",
        raw_orders=[order(1, "03-01 23:59"), order(2, "03-02 00:00")],
        raw_order_items=[
            item(1, 1),
            item(2, 2, quantity="3", subtotal="6"),
            item(3, 2, product=9),
        ],
        raw_products=[make_product(1, 20)],
        raw_categories=[(20, 30, "Balls", "b", march_date_or_time(1))],
    )
    assert values(report_df.filter("week_start = '2026-03-02'").drop("week_start")) == [
        ("category", None, None, 1, 1, 1, 0.25, 0),
        ("category", 30, 20, 3, 6, 1, 0.75, 1),
        ("department", None, None, 1, 1, 1, 0.25, 0),
        ("department", 30, None, 3, 6, 1, 0.75, 1),
        ("total", None, None, 4, 7, 1, 1, 1),
    ]


def test_28_day_window_starts_on_march_3_and_ties_share_rank(ask):
    orders = [order(1, "03-02 23:59"), order(2, "03-03 00:00"), order(3, "03-31 00:00")]
    orders_by_product = {1: [1, 2], 2: [2], 3: [1, 3]}
    items = [
        item(10 * key + n, n, product=key)
        for key, order_ids in orders_by_product.items()
        for n in order_ids
    ]
    products = [make_product(key, 20) for key in (1, 2, 3, 4)]
    report_df = ask(
        "product_movement",
        raw_orders=orders,
        raw_order_items=items,
        raw_products=products,
    )
    assert values(report_df.drop("category_id", "revenue")) == [
        (1, 2, 2, 1, 1, march_date_or_time(3), 1, "steady"),
        (2, 1, 1, 1, 0, march_date_or_time(3), 1, "rising"),
        (3, 2, 2, 0, 1, march_date_or_time(31), 3, "idle"),
        (4, 0, 0, 0, 0, None, 3, "never_sold"),
    ]


def test_gaps_between_orders_use_calendar_days(ask):
    order_times = ["03-01 23:59", "03-02 00:01", "03-02 20:00", "03-07 01:00"]
    report_df = ask(
        "customer_repeat_purchase",
        raw_customers=[make_customer(7), make_customer(8)],
        raw_orders=[
            *(order(*pair) for pair in enumerate(order_times)),
            order(9, customer=99),
        ],
        raw_order_items=[item(1, 0, subtotal="2.5"), item(2, 0), item(3, 9)],
    )
    email_hash = sha256(b"pat@example.com").hexdigest()
    assert values(report_df) == [
        (
            7,
            email_hash,
            4,
            3.5,
            march_date_or_time(1, "23:59"),
            march_date_or_time(7, "01:00"),
            1,
            2,
            5,
            True,
        ),
        (8, email_hash, 0, 0, None, None, None, None, None, False),
    ]


def test_snapshot_diff_distinguishes_null_from_empty_and_treats_invalid_rows_as_absent(
    ask,
):
    customers = [
        make_customer(1),
        make_customer(1, 5, street="", city="town"),
        make_customer(1, 9, street="", city="town"),
    ]
    customers += [make_customer(2), make_customer(2, 5, name=None), make_customer(2, 9)]
    assert values(ask("customer_snapshot_changes", raw_customers=customers)) == [
        (
            march_date_or_time(5),
            1,
            march_date_or_time(1),
            "changed",
            ["customer_street", "customer_city"],
        ),
        (march_date_or_time(5), 2, march_date_or_time(1), "removed", []),
        (march_date_or_time(9), 2, march_date_or_time(5), "added", []),
    ]


def test_revenue_reconciliation_detects_offsetting_mismatches(ask):
    items = [
        item(1, 1, subtotal="1.004"),
        item(2, 2, subtotal="1.5"),
        item(3, 2, subtotal="0.5"),
    ]
    items += [item(4, 3, subtotal="8", price=""), item(5, 9, quantity="2")]
    report_df = ask(
        "revenue_reconciliation",
        raw_orders=map(order, (1, 2, 3, 4)),
        raw_order_items=items,
    )
    assert values(report_df) == [
        (2, march_date_or_time(1), "amount_mismatch", 2, 0, 2, 2, 2),
        (3, march_date_or_time(1), "unpriced", 1, 1, 0, 8, 8),
        (4, march_date_or_time(1), "no_lines", 0, 0, 0, 0, 0),
        (9, None, "no_order", 1, 0, 1, 1, 2),
    ]


def test_loads_only_intact_uploads_and_reports_unlisted_objects(ask):
    csv_body = "1,2026-03-01 10:00:00,7,HELD\n1,2026-03-01 10:00:00,7,PAID\nx\n"
    objects = {
        "raw/batch_id=a/extra": "",
        "raw/batch_id=c/part": "12",
        "raw/stray": "1",
    }
    for batch, uploaded_body in (("a", csv_body), ("b", csv_body.replace("7", "8"))):
        key, file_entry = f"raw/batch_id={batch}/part", claim("", csv_body)
        manifest_doc = {
            **{
                "batch_id": batch,
                "entity": "orders",
                "ingest_date": "2026-03-02",
                "row_count": 3,
            },
            "files": [
                {
                    "key": key,
                    "bytes": file_entry["byte_count"],
                    "checksum": file_entry["checksum"],
                }
            ],
            "schema": [
                {"name": field.name, "type": field.type} for field in ORDERS.fields
            ],
        }
        objects |= {
            key: uploaded_body,
            f"{key}_MANIFEST.json": json.dumps(manifest_doc),
        }
    landed_files = [
        (key, march_date_or_time(2, "01:00"), content)
        for key, content in objects.items()
    ]
    silver_rows = values(ask("upload_silver_orders", landed_files=landed_files))
    assert silver_rows == [
        (1, march_date_or_time(1, "10:00"), 7, "PAID", "a", march_date_or_time(2))
    ]
    assert values(
        ask("unlisted_objects", landed_files=landed_files), "batch_id", "finding"
    ) == [
        (None, "outside_any_batch"),
        ("a", "not_in_manifest"),
        ("c", "batch_not_announced"),
    ]


def test_retry_delay_is_measured_until_successful_attempt_starts(ask):
    attempts = [
        make_task_attempt(1, "t", "02:00", "02:01", "failed"),
        make_task_attempt(1, "t", "02:06", "02:09", number=2),
        make_task_attempt(2, "t", "02:00", "02:01", "failed"),
        make_task_attempt(3, "t", "02:00", "02:01"),
        make_task_attempt(4, "t", None, None, "upstream_failed", number=0),
    ]
    assert values(ask("task_retry_report", task_runs=attempts)) == [
        ("t", march_date_or_time(1), 3, 1, 1, 1, 2, 2, 6)
    ]


def test_exactly_one_gigabyte_uses_smallest_capacity_tier(ask):
    manifests = [manifest("a", 2, bytes_extra=GB), manifest("b", 3, bytes_extra=2 * GB)]
    attempts = [
        make_task_attempt(on, SILVER_TASK, "02:00", "02:15", on=on) for on in (1, 2)
    ]
    assert values(
        ask("capacity_tier_accuracy", task_runs=attempts, batch_manifests=manifests)
    ) == [
        (march_date_or_time(1), "G.1X", 4, 10, 1, 1, 15, 15, 1, 1),
        (march_date_or_time(1), "G.2X", 10, 15, 1, 2, 15, 15, 0, 2.5),
    ]
