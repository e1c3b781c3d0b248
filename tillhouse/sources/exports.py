"""Reader for delimited export files with one record per line, at ROOT/SOURCE/ENTITY/FILE."""

from __future__ import annotations

import codecs
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.errors import MissingSourceError
from tillhouse.functions.delimited import split_record
from tillhouse.operators.frames import union_all
from tillhouse.sources.objects import relative_path
from tillhouse.storage.files import FileSystem


def read_exports(
    spark: SparkSession, root: str, entities: Sequence[Entity]
) -> DataFrame:
    """Read export lines from all sources as (source_name, entity, line_text).

    Raises `MissingSourceError` before anything is read if no source exports one of the entities.
    """
    fs = FileSystem(spark, root)

    def read_entity(entity: Entity) -> DataFrame:
        pattern = f"{root}/*/{entity.location or entity.name}"
        if not fs.matches_any(pattern):
            raise MissingSourceError(f"no export found at {pattern}")
        return _to_source_lines(spark.read.text(pattern), fs.qualified(root), entity)

    return union_all(map(read_entity, entities))


def _to_source_lines(text_df: DataFrame, root: str, entity: Entity) -> DataFrame:
    line = F.col("value")
    if codecs.lookup(entity.encoding).name != "utf-8":
        line = F.decode(line.cast("binary"), entity.encoding)
    if entity.header:
        text_df = text_df.filter(
            split_record(line, entity.delimiter) != F.lit(entity.columns)
        )
    return text_df.select(
        F.substring_index(relative_path(root), "/", 1).alias("source_name"),
        F.lit(entity.name).alias("entity"),
        line.alias("line_text"),
    )
