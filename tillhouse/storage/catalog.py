"""Writes through the Spark catalog, which is required for bucketed table layouts."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.storage.lake import Lake


def _to_sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_for_reporting(
    lake: Lake, database: str, entity: Entity, df: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Save `df` as DATABASE.ENTITY in the entity's reporting layout and compute statistics.

    Bucketing on the join key avoids a shuffle in reports, and sorting on the filter column enables
    row group skipping. `buckets` defaults to the number of shuffle partitions. A skewed bucket is
    written by multiple tasks. Entities without a layout are written unbucketed, since their
    statistics let Spark broadcast them.
    """
    spark = lake.spark
    table_name = f"`{database}`.`{entity.name}`"
    db_path = lake.path(database)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_to_sql_literal(db_path)}"
    )
    writer = df.write
    if join_key := entity.bucket_by:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        bucketed_df = df.withColumn("_bucket", F.pmod(F.hash(join_key), buckets))
        writer = bucketed_df.hint("rebalance", "_bucket").drop("_bucket").write
        writer = writer.bucketBy(buckets, join_key).sortBy(entity.sort_by or join_key)
    path = f"{db_path}/{entity.name}/{uuid4().hex}"
    writer.saveAsTable(table_name, format="parquet", mode="overwrite", path=path)
    stats_columns = ", ".join(
        sorted({*entity.key, entity.bucket_by, entity.sort_by} - {None})
    )
    spark.sql(
        f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR COLUMNS {stats_columns}"
    )
    return spark.table(table_name)
