"""CLI tests for corrections, backfills, initial loads and multiple channels in one lake.

These tests damage files deliberately, and all rows are synthetic.
"""

from __future__ import annotations

import json
from itertools import count

import pytest

from tests.support import (
    at,
    day,
    make_df,
    local_path,
    make_raw_df,
    values,
    write_exports,
)
from tillhouse.cli import main
from tillhouse.entities import DEPARTMENTS, load_entities
from tillhouse.errors import LostBronzeError
from tillhouse.jobs import backfill
from tillhouse.jobs.daily import DailyRun
from tillhouse.jobs.gold import GoldTable

DEFINITION = """
[entities.sales]
key = ["sale_id"]
event_time = "sold_at"
lookback_days = 1
fields = [
    { name = "sale_id", type = "bigint", required = true },
    { name = "sold_at", type = "timestamp", required = true },
    { name = "state" },
]
"""


def make_sales_csv(*rows: tuple[int, str, str]) -> str:
    return "".join(
        f"{key},2026-{month_day} 10:00:00,{state}\n" for key, month_day, state in rows
    )


class SalesLakeHarness:
    """Run CLI commands against a lake with a single `sales` entity."""

    def __init__(self, lake, folder) -> None:
        self.lake = lake
        self.folder = folder
        self._numbers = count()
        (folder / "entities.toml").write_text(DEFINITION)
        (self.entity,) = load_entities(folder / "entities.toml")

    def command(self, name: str, *options: str) -> int:
        path_args = (
            "--lake",
            self.lake.root,
            "--definitions",
            f"{self.folder}/entities.toml",
        )
        return main([name, *path_args, *options])

    def exports(self, **csv_by_source: str) -> str:
        files = {f"{source}/sales": text for source, text in csv_by_source.items()}
        return write_exports(self.folder / f"exports{next(self._numbers)}", files)

    def night(self, data_day: int, *options: str, **csv_by_source: str) -> int:
        date_args = (
            "--data-date",
            f"2026-03-{data_day}",
            "--through",
            f"2026-03-{data_day}",
        )
        return self.command(
            "daily", *date_args, "--exports", self.exports(**csv_by_source), *options
        )

    def silver(self) -> list:
        return values(self.lake.silver(self.entity).read(), "sale_id", "state")

    def gold(self) -> list:
        return values(GoldTable(self.lake, self.entity).read(), "sale_id", "state")


@pytest.fixture
def shop(lake, tmp_path) -> SalesLakeHarness:
    return SalesLakeHarness(lake, tmp_path)


def test_revision_corrects_full_window_and_deletes_omitted_rows(shop):
    initial_csv = make_sales_csv(
        (1, "03-15", "wrong"), (2, "03-20", "wrong"), (3, "03-16", "surplus")
    )
    assert shop.night(20, till=initial_csv) == 0
    assert shop.night(21, till=make_sales_csv((2, "03-20", "later"))) == 0
    corrected_csv = make_sales_csv((1, "03-15", "right"), (2, "03-20", "right"))
    assert shop.night(20, "--revision", "2", till=corrected_csv) == 0
    assert shop.gold() == [(1, "right"), (2, "later")]
    assert shop.silver() == [(1, "right"), (2, "later"), (2, "right")]
    revision_run = DailyRun(shop.lake, day("2026-03-21"), revision=2)
    assert revision_run.extraction_start("till", [shop.entity]).date() == day(
        "2026-03-20"
    )

    # A missing file fails the backfill unless its batch is withdrawn. Old revisions aren't restored.
    (file,) = local_path(shop.lake.root).glob("raw/*/*/ingest_date=2026-03-22/*/*.csv")
    file.unlink()
    date_args = ("--first", "2026-03-21", "--last", "2026-03-22")
    before = (shop.silver(), shop.gold())
    assert shop.command("backfill", *date_args) == 1
    assert (shop.silver(), shop.gold()) == before
    assert (
        shop.command(
            "backfill", *date_args, "--withdraw", file.parent.name.partition("=")[2]
        )
        == 0
    )
    assert shop.gold() == shop.silver() == [(1, "right"), (2, "right")]


def test_historical_data_reaches_gold_only_with_initial_load_flag(shop):
    history_csv = make_sales_csv((1, "01-05", "old"), (2, "03-20", "new"))
    assert (shop.night(20, till=history_csv), shop.gold()) == (1, [])
    assert shop.night(20, "--initial-load", till=history_csv) == 0
    assert shop.gold() == [(1, "old"), (2, "new")]
    warnings_df = shop.lake.table("audit/quality").read().filter("status = 'warn'")
    assert values(warnings_df, "check_name", "failures") == [
        ("freshness_of_history", 1)
    ]


def test_replay_aborts_without_changes_when_bronze_rows_are_missing(spark, lake):
    dates = [day("2026-03-01"), day("2026-03-02")]
    raw_df = make_raw_df(
        spark, DEPARTMENTS, [(1, "Toys", f"{date:%d}", date, None) for date in dates]
    )
    backfill.BronzeTables(lake, DEPARTMENTS).store(raw_df)
    (file,) = local_path(lake.root).glob("bronze/*/*/ingest_date=2026-03-02/*.parquet")
    file.unlink()

    def replay(*withdrawn: tuple) -> list:
        withdrawn_df = make_df(spark, "batch_id string, entity string", withdrawn)
        backfill.replay_dates(lake, [DEPARTMENTS], dates, withdrawn_df)
        return values(GoldTable(lake, DEPARTMENTS).read(), "batch_id")

    with pytest.raises(LostBronzeError, match="batch 02"):
        replay()
    assert lake.silver(DEPARTMENTS).is_empty()
    assert replay(("02", "departments")) == ["01"]
    assert values(lake.registry.state(), "batch_id", "stage") == [("01", "LOADED")]
