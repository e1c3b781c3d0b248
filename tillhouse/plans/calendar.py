"""Default dates for the named queries."""

from datetime import UTC, date, datetime

# The next run's last data date, ingest date and extraction window.
DATA_DATE = date(2026, 3, 31)
RUN_DATE = date(2026, 4, 1)
WINDOW_START = datetime(2026, 3, 25, tzinfo=UTC)
WINDOW_END = datetime(2026, 4, 1, tzinfo=UTC)
GOLD_DEADLINE = datetime(2026, 4, 1, 4, tzinfo=UTC)

# The latest ingested dates, and the cutoff between historical and incremental loads.
LAST_INGEST_DATE = date(2026, 3, 31)
LAST_FULL_SALES_DAY = date(2026, 3, 30)
HISTORY_END = date(2026, 3, 24)

# Train/test cutoffs: models are trained on earlier data and evaluated on later data.
MONTH_START = date(2026, 3, 1)
FORECAST_START = date(2026, 3, 17)

# Maintenance jobs.
FIRST_LOAD_DATE = date(2026, 3, 30)
BACKFILL_FIRST = date(2025, 10, 1)
BACKFILL_LAST = date(2026, 3, 15)
SILVER_RETENTION_DATE = date(2026, 12, 15)
