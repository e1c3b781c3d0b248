"""Platform-wide SLA targets, quality thresholds, retention periods and sizing constants."""

from datetime import time
from typing import NamedTuple

MB = 2**20
GB = 2**30

# File sizing.
TARGET_FILE_BYTES = 128 * MB
MIN_ROWS_PER_FILE = 50_000
MAX_ROWS_PER_FILE = 500_000
WIDTH_SAMPLE_ROWS = 1_000
COMPRESSION_FACTOR = 2

# Batch lifecycle stages in order, and the two statuses used only by arrival validation.
STAGES = ("LANDED", "VALIDATED", "CRAWLED", "TRANSFORMED", "DQ_PASSED", "LOADED")
VALIDATOR_STATUSES = ("QUARANTINED", "COMPLETED")

# Quality thresholds.
LOOKBACK_DAYS = 1
FRESHNESS_DAYS = 7
ROW_COUNT_TOLERANCE_PERCENT = 20
EVENT_LATENESS_HOURS = 24
MONEY_TOLERANCE = 0.005

# Retention.
RAW_ARCHIVE_DAYS = 30
RAW_EXPIRY_DAYS = 180
SILVER_RETENTION_MONTHS = 13

# SLAs. Times of day are UTC, on the day after the data date.
RUN_START_TIME = time(2, 0)
LAYER_DEADLINES = {"bronze": time(2, 40), "silver": time(3, 15), "gold": time(4, 0)}
RUN_BUDGET_MINUTES = 150
GOLD_LAG_HOURS = 26
SUCCESS_RATE_TARGET = 0.99
RECOVERY_POINT_HOURS = 24
RECOVERY_TIME_HOURS = 4
BACKFILL_HOURS = 2

# Task ids as they appear in the scheduler's history, and their budgets in minutes.
LANDING_TASK = "land_bronze_{entity}"
SILVER_TASK = "glue_silver_done"
GOLD_TASK = "redshift_load"
TASK_BUDGET_MINUTES = {
    "land_bronze": 30,
    "lambda_arrival_validation": 10,
    "glue_crawler_ready": 45,
    "glue_silver_job": 90,
    "athena_dq_gate": 15,
    "redshift_load": 30,
}
DEFAULT_BUDGET_MINUTES = 30

# Severity by incident type, and the severities that page the on-call engineer.
SEVERITIES = {
    "gold_missed": "P1",
    "run_over_budget": "P2",
    "stage_over_budget": "P2",
    "row_count_delta": "P2",
    "schema_change": "P2",
    "quarantine": "P3",
}
ON_CALL_SEVERITIES = ("P1", "P2")


class CapacityTier(NamedTuple):
    max_gb: float
    worker_type: str
    number_of_workers: int
    estimated_minutes: int


# Cluster sizes for the silver job by landed volume; the last tier has no upper bound.
CAPACITY_TIERS = (
    CapacityTier(1, "G.1X", 4, 10),
    CapacityTier(10, "G.2X", 10, 15),
    CapacityTier(30, "G.2X", 20, 25),
    CapacityTier(60, "G.2X", 40, 35),
    CapacityTier(120, "G.2X", 80, 55),
    CapacityTier(float("inf"), "G.2X", 120, 75),
)
DAILY_HEADROOM_GB = 100
