"""End-to-end CLI tests covering two daily runs for a small retailer.

All customer data, including addresses and passwords, is synthetic.
"""

from __future__ import annotations

import pytest

from tests.support import at, day, values, write_exports
from tillhouse.cli import main
from tillhouse.entities import ORDERS, RETAIL
from tillhouse.jobs import marts, watermarks
from tillhouse.jobs.gold import GoldTable
from tillhouse.storage.lake import Lake

FIRST_NIGHT = {
    "shop/departments": "1,Sport\n",
    "shop/categories": "2,1,Balls\n",
    "shop/products": "3,2,Ball,,5.00,\n",
    "shop/customers": "7,Pat,Doe,pat@example.com,not-a-password,1 Main St,Town,TX,00001\n",
    "shop/orders": "1,2026-03-01 10:00:00,7,PLACED\n2,2026-03-02 10:00:00,7,PLACED\n",
    "shop/order_items": "10,1,3,2,10.00,5.00\n20,2,3,1,5.00,5.00\n",
}
SECOND_NIGHT = FIRST_NIGHT | {
    "shop/orders": (
        "0,2026-02-28 10:00:00,7,PAID\n1,2026-03-01 10:00:00,7,PAID\n2,2026-03-02 10:00:00,7,HELD\n"
    ),
    "kiosk/orders": "5,2026-03-02 11:00:00,99,PAID\n",
    "kiosk/order_items": "\n",
}


@pytest.fixture(scope="module")
def retailer(spark) -> Lake:
    return Lake.create(spark)


@pytest.fixture(scope="module")
def second_night(retailer, tmp_path_factory) -> list[str]:
    """Run both daily loads. In the second, an unknown customer ID blocks the kiosk source."""
    for exit_code, date, files in (
        (0, "2026-03-01", FIRST_NIGHT),
        (1, "2026-03-02", SECOND_NIGHT),
    ):
        exports_dir = write_exports(tmp_path_factory.mktemp("exports"), files)
        command = [
            "daily",
            "--lake",
            retailer.root,
            "--data-date",
            date,
            "--exports",
            exports_dir,
        ]
        command += ["--ingest-date", f"2026-03-0{int(date[-1]) + 1}"]
        assert main(command) == exit_code
    return command


def gold(lake: Lake) -> list:
    return [values(GoldTable(lake, entity).read()) for entity in RETAIL]


def test_incremental_load_starts_at_watermark_minus_lookback(retailer, second_night):
    orders = values(GoldTable(retailer, ORDERS).read(), "order_id", "order_status")
    assert orders == [(1, "PAID"), (2, "HELD")]
    control_df = watermarks.control_table(retailer).read().filter("entity = 'orders'")
    watermark_by_source = dict(values(control_df, "source_name", "watermark"))
    assert watermark_by_source == {"shop": at("2026-03-03"), "kiosk": None}


def test_landed_folders_are_catalogued(retailer, second_night):
    assert (
        retailer.table("catalogue/folders").read().count() == 2 * len(FIRST_NIGHT) + 1
    )


def test_daily_run_is_idempotent(retailer, second_night):
    before = gold(retailer), values(retailer.registry.log())
    main(second_night)
    assert (gold(retailer), values(retailer.registry.log())) == before


def test_marts_are_built_from_gold(retailer, second_night):
    assert (
        main(["publish-marts", "--lake", retailer.root, "--as-of", "2026-03-03"]) == 0
    )
    mart_dfs = {name: retailer.table(f"marts/{name}").read() for name in marts.MARTS}
    assert values(mart_dfs["daily_sales"], "revenue_month_to_date") == [10, 15]
    assert values(mart_dfs["sales_fact"], "department_name") == ["Sport"] * 2
    assert [name for name, df in mart_dfs.items() if df.isEmpty()] == [
        "billing_findings"
    ]


def test_expired_silver_partition_is_backfilled_from_bronze(
    retailer, second_night, capsys
):
    table = retailer.silver(ORDERS)
    common_args = ["--lake", retailer.root, "--entities", "orders"]
    original_rows = values(table.read())
    assert main(["expire", *common_args, "--as-of", "2027-04-03"]) == 0
    assert table.partitions() == ["2026-03-03"]
    assert main(["unused", *common_args]) == 0
    assert "/ingest_date=2026-03-02\n" in capsys.readouterr().out
    assert (
        main(
            ["backfill", *common_args, "--first", "2026-03-01", "--last", "2026-03-02"]
        )
        == 0
    )
    assert main(["compact", *common_args]) == 0
    assert values(table.read()) == original_rows


def test_missing_export_fails_with_error_message(lake, tmp_path, caplog):
    path_args = ["--lake", lake.root, "--exports", str(tmp_path)]
    assert main(["daily", *path_args, "--data-date", "2026-03-01"]) == 1
    assert "no export found" in caplog.text


def test_named_queries_are_listed_and_run(spark, usual_tables, tmp_path, capsys):
    output_path = str(tmp_path / "plan")
    assert main(["queries"]) == 0 and "capacity_plan" in capsys.readouterr().out
    assert (
        main(
            ["query", "capacity_plan", "--data", usual_tables, "--output", output_path]
        )
        == 0
    )
    assert "number_of_workers" in spark.read.parquet(output_path).columns
