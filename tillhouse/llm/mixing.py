"""Mix sources to target weights with pivotal sampling (Deville and Tillé, Biometrika 1998).

A source's target gives each of its documents a fractional number of copies. Rounding them
independently would miss the target by a random amount. Instead, each pivotal step randomly moves
mass (in words) between two documents until one has a whole number of copies, and carries the other
forward. Steps run in small groups, and each group's residual document moves up to the next level
of a tree reduction, so no task has to hold an entire source. Every step preserves both the total
word count and each document's expected number of copies.

The final residual document cannot be paired, so it causes a rounding error. To keep that error
small, the few documents that make up a large fraction of their source are sampled first, and their
rounding error is redistributed over the remaining documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import join_results, let, with_struct_fields, word_count
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import find_frequent_values, lookup_join
from tillhouse.storage.scratch import ScratchDirectory, materialize

MAX_COPIES = 3
FAN_IN = 64


def measured(docs: DataFrame) -> DataFrame:
    """Add `size`, the number of whitespace-separated words. Null text has no words."""
    return docs.withColumn("size", word_count())


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning weights round-robin in code point order, nulls last."""
    sort_order = F.col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(sort_order)
    sources = materialize(sources.withColumn("part", F.spark_partition_id()))
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partitions = sources.groupBy("part").count()
    partitions = partitions.select(
        "part", F.zeroifnull(F.sum("count").over(preceding_window)).alias("before")
    )
    ranked = sources.withColumn(
        "own", F.rank().over(Window.partitionBy("part").orderBy(sort_order))
    )
    cycle_index = ((F.col("before") + F.col("own") - 1) % len(weight_cycle)).cast("int")
    weight = F.get(F.lit([float(value) for value in weight_cycle]), cycle_index)
    return ranked.join(partitions, "part").select("source", weight.alias("weight"))


def source_targets(
    sized_docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Return the word count (`source_size`) and word budget (`target`) of each `source`.

    The total budget, `share` of all words, is split by weight. Each target is capped at
    `max_copies` times the source's size, and the excess is redistributed to the other sources.
    Null is treated as a regular source. A source with a missing or non-positive weight gets a
    target of zero. If a source has several weights, the maximum is used.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    sizes = sized_docs.groupBy("source").agg(
        F.zeroifnull(F.sum("size")).alias("source_size")
    )
    weights = weights.groupBy("source").agg(
        F.max(weight.cast("double")).alias("weight")
    )
    sources = join_results(sizes, [F.col("source")], weights)
    sources = materialize(sources.withColumn("weight", F.greatest(weight, F.lit(0.0))))

    # Water-filling: raising words_per_weight can only cap more sources, so the loop terminates.
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > size * max_copies
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(size),
            F.sum(F.when(is_capped, size * max_copies).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = F.least(
                weight * words_per_weight, (size * max_copies).cast("double")
            )
            return sources.select("source", size, target.alias("target"))
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def allocate_copies(
    sized_docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, `target` and `copies` to the documents returned by `measured`.

    Targets come from `source_targets`, and `copies` is target / source_size, rounded down or up.
    The final residual is rounded to the nearest integer, so a source misses its target by at most
    half of one document, usually a small one. Documents with no words get zero copies. Rows with
    the same `doc_id`, `source` and `size` (null-safe) are rounded together as one sampling unit.
    The result depends on the seed, but not on row order or partitioning.
    """
    key_cols = [F.col("doc_id"), F.col("source"), F.col("size")]
    # Encode the nullable source as a non-null join key.
    stratum = F.to_json(F.array("source"))
    with ScratchDirectory(sized_docs.sparkSession) as scratch:
        units = sized_docs.groupBy(*key_cols).agg(F.sum("size").alias("words"))
        units = scratch.keep(units.withColumn("stratum", stratum))
        sizes = units.select("source", F.col("words").alias("size"))
        targets = source_targets(sizes, weights, share, max_copies)
        targets = targets.withColumn("stratum", stratum).drop("source")
        hot_keys = find_frequent_values(units, ["stratum"])["stratum"]
        sampling_rate = F.when(
            F.col("words") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0.0)
        units = lookup_join(units, targets, "stratum", hot=hot_keys, spread_by="doc_id")
        seeded_hash = F.xxhash64(F.lit(seed), *key_cols)
        units = units.withColumns(
            {
                "whole": F.floor(sampling_rate),
                "chance": sampling_rate % 1,
                "draw": seeded_hash,
            }
        )

        is_large = F.col("words") * FAN_IN > F.col("source_size")
        large_results = scratch.keep(
            _sample_level(_select_rounding_candidates(units.filter(is_large)), bits=0)
        )
        rounding_error = F.col("holder.mass") - F.when(
            _should_round_up(), F.col("holder.room")
        ).otherwise(0)
        stratum_errors = large_results.select(
            "stratum", "total_room", rounding_error.alias("owed")
        )
        small_units = lookup_join(
            units.filter(~is_large),
            stratum_errors,
            "stratum",
            hot=hot_keys,
            spread_by="doc_id",
        )
        adjustment = F.zeroifnull(
            F.try_divide("owed", F.col("source_size") - F.col("total_room"))
        )
        small_units = small_units.withColumn(
            "chance", F.least(F.col("chance") + adjustment, F.lit(1.0))
        )

        selected_units = union_all(
            [
                _extract_selected_units(large_results, last=True),
                *_run_pivotal_sampling(
                    _select_rounding_candidates(small_units), scratch
                ),
            ]
        )
        copies = (F.col("whole") + F.zeroifnull("won")).alias("copies")
        allocations = join_results(units, key_cols, selected_units).select(
            *key_cols, "source_size", "target", copies
        )
        return join_results(sized_docs, key_cols, materialize(allocations))


def explode_copies(allocations: DataFrame) -> DataFrame:
    """Explode the output of `allocate_copies` into one row per copy, numbered from 1 in `copy`."""
    sampled_docs = allocations.filter(F.col("copies") > 0)
    return sampled_docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def _select_rounding_candidates(units: DataFrame) -> DataFrame:
    """Select the units with a fractional number of copies.

    `room` is the word count of one full copy, and `mass` is the part of it allocated so far.
    """
    return units.filter("chance > 0 AND words > 0").select(
        "stratum",
        "draw",
        F.struct("doc_id", "source", "size").alias("unit"),
        F.col("words").cast("double").alias("room"),
        (F.col("chance") * F.col("words")).alias("mass"),
    )


def _run_pivotal_sampling(
    candidates: DataFrame, scratch: ScratchDirectory
) -> Iterator[DataFrame]:
    """Yield the units rounded up at each tree level. Each level has `FAN_IN` times fewer groups."""
    max_stratum_size = (
        candidates.groupBy("stratum").count().agg(F.max("count")).first()[0] or 1
    )
    bits_per_level = int(math.log2(FAN_IN))
    for bits in [
        *range(max_stratum_size.bit_length() - bits_per_level, 0, -bits_per_level),
        0,
    ]:
        level_results = scratch.keep(_sample_level(candidates, bits))
        yield _extract_selected_units(level_results, last=not bits)
        candidates = level_results.select("stratum", "holder.*")


def _sample_level(candidates: DataFrame, bits: int) -> DataFrame:
    """Group candidates by stratum and the leading `bits` bits of `draw`, then sample each group."""
    group_id = F.shiftrightunsigned("draw", 64 - bits) if bits else F.lit(0)
    groups = candidates.groupBy("stratum", group_id.alias("group")).agg(
        F.sort_array(F.collect_list(F.struct("draw", "unit", "room", "mass"))).alias(
            "lineup"
        ),
        F.sum("room").alias("total_room"),
    )
    return with_struct_fields(groups, _sample_group(F.col("lineup"))).drop("lineup")


def _should_round_up() -> Column:
    return 2 * F.col("holder.mass") >= F.col("holder.room")


def _extract_selected_units(level_results: DataFrame, last: bool) -> DataFrame:
    with_residual = F.array_append("winners", F.col("holder.unit"))
    units = F.when(F.lit(last) & _should_round_up(), with_residual).otherwise(
        F.col("winners")
    )
    return level_results.select(F.inline(units), F.lit(1).alias("won"))


def _sample_group(candidates: Column) -> Column:
    """Reduce a group to its residual candidate (`holder`) and the units rounded up (`winners`)."""
    initial_state = F.struct(
        candidates[0].alias("holder"), F.slice(candidates.unit, 1, 0).alias("winners")
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, _apply_pivotal_step
    )


def _apply_pivotal_step(state: Column, candidate: Column) -> Column:
    """Randomly move mass between the residual and `candidate` until one is full or empty."""
    residual = state.holder
    gain = F.least(residual.room - residual.mass, candidate.mass)
    loss = F.least(residual.mass, candidate.room - candidate.mass)
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(residual.draw, candidate.draw), 11) / 2.0**53
    )
    residual_receives = uniform_draw * (gain + loss) < loss
    total_mass = residual.mass + candidate.mass

    def transfer_mass(pair: Column) -> Column:
        receiver, donor = pair[0], pair[1]
        receiver_full_state = F.struct(
            donor.withField("mass", total_mass - receiver.room).alias("holder"),
            F.array_append(state.winners, receiver.unit).alias("winners"),
        )
        donor_empty_state = state.withField(
            "holder", receiver.withField("mass", total_mass)
        )
        return F.when(total_mass >= receiver.room, receiver_full_state).otherwise(
            donor_empty_state
        )

    ordered_pair = F.when(residual_receives, F.array(residual, candidate)).otherwise(
        F.array(candidate, residual)
    )
    return let(ordered_pair, transfer_mass)
