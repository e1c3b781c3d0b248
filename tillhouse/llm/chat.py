"""Format conversations as training text with loss masks and attachments.

Turns are flattened map-side. A single shuffle then groups them into segments with a bounded
number of turns, so arbitrarily long conversations are distributed across tasks and rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import Batches, map_arrow_partitions, apply_text_udf
from tillhouse.llm.chat_parts import PART_SCHEMA, ChatTemplate, PartExpander, text_part
from tillhouse.llm.columns import join_results

SEGMENT_TURNS = 256
TRAINED_ROLE = "assistant"

_DIGEST_FIELDS = ("turns", "loss")
_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "n_attachments")
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint, n_attachments bigint"
)


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a `parts` column to text-only turns."""
    return turns.withColumn("parts", F.array(text_part(F.col("text"))))


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    expander: PartExpander = PartExpander(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format (conv_id, turn, role, parts) rows into one row per conversation segment.

    Output columns:

    - `conv_id`, `segment`: the sort key for a conversation's rows
    - `n_segments`: the number of segments in the conversation, usually 1
    - `text`: the formatted text, with a placeholder for each attachment
    - `loss_spans`: `start` and `end` of each assistant message, as zero-based code point offsets
    - `attachments`: `type`, `uri`, `start` and `n_tokens` of each, in placeholder order
    - `n_tokens`: the token count from the SentencePiece model at `tokenizer_path`, with each
      control string counted as one token and attachments expanded

    Every input row is a turn, including duplicates. Turns are sorted by `turn` (nulls last), then
    role and content. A null role, part or parts list is treated as empty, and rows with a null
    `conv_id` form a single conversation.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART_SCHEMA}>"))
    turn_range = F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(2**63 - 1))
    flattened_df = turns.select(
        F.struct("conv_id", turn_range)
        .cast("struct<conv_id: long, range: long>")
        .alias("place"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        template.flatten(F.transform(parts, expander.visit)).alias("content"),
    )
    multi_segment_df = _find_multi_segment_conversations(
        flattened_df.select("place"), segment_turns
    )

    # Duplicate turn numbers can overflow a range, which is then split into multiple segments.
    range_window = Window.partitionBy("place").orderBy("turn", "role", "content")
    flattened_df = flattened_df.withColumn(
        "number", F.row_number().over(range_window) - 1
    )
    flattened_df = flattened_df.withColumn(
        "overflow", F.floor(F.col("number") / segment_turns)
    )
    segment_key = ["place", "overflow"]
    preceding_window = Window.partitionBy(*segment_key).orderBy("number")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)

    header = template.header(F.col("role"))
    body = F.col("content.body")
    start = F.col("start")
    rendered_df = flattened_df.withColumn(
        "text", F.concat(header, body, F.lit(template.closing))
    )
    turn_offset = F.zeroifnull(F.sum(F.length("text")).over(preceding_window))
    rendered_df = rendered_df.withColumn("start", turn_offset + F.length(header))
    span = F.struct(start, (start + F.length(body)).alias("end"))
    shifted_attachments = F.transform(
        "content.attachments", lambda a: a.withField("start", a.start + start)
    )
    turn = F.struct(
        "number",
        "role",
        "text",
        span.alias("span"),
        shifted_attachments.alias("attachments"),
    )
    segments_df = rendered_df.groupBy(*segment_key).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    formatted_df = segments_df.join(multi_segment_df, "place", "left").select(
        "place.conv_id",
        F.struct("place.range", "overflow").alias("segment"),
        F.coalesce("n_segments", F.lit(1)).alias("n_segments"),
        F.array_join("turns.text", "").alias("text"),
        F.filter("turns", lambda turn: turn.role == TRAINED_ROLE).span.alias(
            "loss_spans"
        ),
        F.flatten("turns.attachments").alias("attachments"),
    )

    tokenizer = SentencePieceProcessor(model_file=str(tokenizer_path))
    text_tokens = apply_text_udf(
        partial(_count_tokens, tokenizer, template.controls), "bigint"
    )
    expansion_tokens = F.aggregate(
        "attachments", F.lit(0).cast("long"), lambda acc, a: acc + a.n_tokens - 1
    )
    return formatted_df.withColumn("n_tokens", text_tokens + expansion_tokens)


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests of the formatted text to reconcile against the source.

    `turns_sha256` hashes each parsed turn's role and text, each followed by a newline.
    `loss_sha256` and `loss_chars` cover the unescaped text in the loss spans. Single-segment
    conversations are hashed map-side, so their text is not shuffled. Hashing is sequential, so
    each longer conversation is streamed through one task, one batch of segments at a time.
    """

    def extract_loss_text(span: Column) -> Column:
        return template.unescape(
            F.substr("text", span.start + 1, span.end - span.start)
        )

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    def hash_if_single_segment(name: str) -> Column:
        digest = F.unhex(F.sha2(name, 256))
        return F.when(F.col("is_whole"), digest).otherwise(F.col(name).cast("binary"))

    parsed_df = formatted_df.withColumn("turns", template.parse(F.col("text"))).select(
        "conv_id",
        "segment",
        (F.col("n_segments") == 1).alias("is_whole"),
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", serialize_turn), "").alias("turns"),
        F.array_join(F.transform("loss_spans", extract_loss_text), "").alias("loss"),
        F.length("text").alias("formatted_chars"),
        "n_tokens",
        F.size("attachments").alias("n_attachments"),
    )
    parsed_df = parsed_df.withColumn("loss_chars", F.length("loss"))
    parsed_df = parsed_df.withColumns(
        {name: hash_if_single_segment(name) for name in _DIGEST_FIELDS}
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_arrow_partitions(
        sorted_df.drop("segment"), _digest_partition, _DIGEST_SCHEMA
    )


def _find_multi_segment_conversations(
    range_keys: DataFrame, segment_turns: int
) -> DataFrame:
    """Return `place` and `n_segments` for each turn range of a multi-segment conversation."""
    conv_id = F.col("place.conv_id").alias("conv_id")
    ranges = range_keys.groupBy("place").agg(
        F.ceil(F.count("*") / segment_turns).alias("segments")
    )
    totals = ranges.groupBy(conv_id).agg(F.sum("segments").alias("n_segments"))
    return join_results(
        ranges.select("place"), [conv_id], totals.filter("n_segments > 1")
    ).dropna()


def _count_tokens(
    tokenizer: SentencePieceProcessor, control_tokens: tuple[str, ...], texts: pa.Array
) -> pa.Array:
    split_texts = map(
        re.compile("|".join(map(re.escape, control_tokens))).split, texts.to_pylist()
    )
    return pa.array(
        sum(len(tokenizer.encode(chunk)) + 1 for chunk in chunks) - 1
        for chunks in split_texts
    )


def _digest_conversation(conv_id: int | None, segments: Iterator[dict]) -> dict:
    hashers, sums = {name: hashlib.sha256() for name in _DIGEST_FIELDS}, dict.fromkeys(
        _SUM_COLUMNS, 0
    )
    for segment in segments:
        for name, hasher in hashers.items():
            hasher.update(segment[name])
        sums = {name: total + segment[name] for name, total in sums.items()}
    digests = {
        f"{name}_sha256": (
            segment[name] if segment["is_whole"] else hasher.digest()
        ).hex()
        for name, hasher in hashers.items()
    }
    return {"conv_id": conv_id} | sums | digests


def _digest_partition(batches: Batches) -> Iterator[dict]:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    conversations = (
        _digest_conversation(*group)
        for group in groupby(segments, itemgetter("conv_id"))
    )
    for rows in batched(conversations, 10_000):
        yield {name: [row[name] for row in rows] for name in rows[0]}
