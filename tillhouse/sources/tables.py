"""Reader for input tables stored as NAME.parquet in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import MissingSourceError
from tillhouse.sources import event_pages, manifest_documents
from tillhouse.storage.files import FileSystem
from tillhouse.storage.registry import STATUS_SCHEMA

# Platform tables have fixed schemas. Raw table schemas depend on the source, so they are
# inferred from the files and then validated against the entity schema.
DECLARED_SCHEMAS = {
    "source_lines": "source_name string, entity string, line_no bigint, line_text string",
    "landed_files": "object_key string, modified_at timestamp, body string",
    "batch_manifests": manifest_documents.TABLE_SCHEMA,
    "registry_log": STATUS_SCHEMA,
    "task_runs": (
        "run_id bigint, source_name string, run_type string, data_date date, "
        "run_started_at timestamp, task_id string, try_number int, task_state string, "
        "started_at timestamp, ended_at timestamp"
    ),
    "api_pages": event_pages.REQUEST_SCHEMA,
    "sla_exclusions": (
        "exclusion_id bigint, kind string, source_name string, starts_at timestamp, "
        "ends_at timestamp"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, interpreting timestamps without a time zone as UTC."""
    path = f"{data_dir}/{name}.parquet"
    if not FileSystem(spark, path).exists(path):
        raise MissingSourceError(f"there is no table {name} in {data_dir}")
    if name in DECLARED_SCHEMAS:
        return spark.read.schema(DECLARED_SCHEMAS[name]).parquet(path)
    df = spark.read.parquet(path)
    ntz_columns = [column for column, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return df.withColumns(
        {column: F.col(column).cast("timestamp") for column in ntz_columns}
    )
