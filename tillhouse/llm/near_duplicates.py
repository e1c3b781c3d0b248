"""Near-duplicate detection using MinHash LSH and connected components.

1. Collapse documents with identical shingle sets into one node.
2. Link the members of each LSH bucket to one centre, so n members need n edges, not n squared.
   Buckets with the same centre form a star graph, and nodes that share a bucket share a star.
3. Verify each star's edges by exact Jaccard similarity. Members still in different components are
   then compared with each other, so a matching pair is found even if one does not match the centre.
4. Take the connected components of the verified edges as the duplicate groups.

A star too large for one task is split into blocks, with the centre replicated to each. This
resolves a skewed group of near-duplicates in linear work. If such a star's members end up in
several components, a cross-block edge may have been missed. A second pass therefore regroups those
members into stars by prefix filtering, using the rare shingles that any matching pair must share,
and compares the members outside each star's largest component with all members of that star.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, lengths_to_row_indices
from tillhouse.llm.batches import apply_text_udf, valid_utf8_text
from tillhouse.llm.columns import NULL_ID_SENTINEL, identity, with_struct_fields
from tillhouse.llm.minhash import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    compute_shingle_sets,
    sketch,
)
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import ScratchDirectory, materialize

BLOCK_SHINGLES = 1_000_000
# Fixed per-node overhead, measured in shingles, which also bounds the number of nodes per block.
NODE_SHINGLES = 4_000


def find_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and the text `variant` for every row.

    Text is tokenized on whitespace and ASCII letters are lowercased. The component id is the
    smallest `doc_id` in the connected component, and that document is marked as kept. Null ids
    sort last. If several texts share the smallest id, only one is kept. A text that is null or
    has no words never matches another.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        sketches = apply_text_udf(partial(sketch, config), SKETCH_SCHEMA)
        sketched_docs = scratch.keep(
            with_struct_fields(docs.select(*identity(), "text"), sketches).drop("text")
        )
        nodes = scratch.keep(_build_nodes(sketched_docs))
        lsh_buckets = nodes.withColumn("bucket", F.explode("buckets"))
        star_members = scratch.keep(
            _assign_blocks(_build_stars(lsh_buckets), block_shingles)
        )
        texts = scratch.keep(
            _get_node_texts(docs, _semi_join(nodes, star_members, "node"))
        )

        all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
        tile_ids = F.when(F.col("node") == F.col("centre"), all_blocks).otherwise(
            F.array("block")
        )
        candidates = star_members.withColumn("tile", F.explode(tile_ids)).withColumn(
            "probes", F.lit(True)
        )
        component_maps = [
            connected_components(
                _verify_candidates(_assign_components(candidates, []), texts, config)
            )
        ]

        if not (split_stars := star_members.where("blocks > 1")).isEmpty():
            unresolved_stars = _semi_join(
                split_stars,
                _find_minority_members(_assign_components(split_stars, component_maps)),
                "centre",
            )
            prefix_buckets = _build_prefix_filter_buckets(
                _semi_join(texts, unresolved_stars, "node"), config, scratch
            )
            prefix_stars = scratch.keep(
                _assign_components(
                    _assign_blocks(_build_stars(prefix_buckets), block_shingles),
                    component_maps,
                )
            )
            minority_members = scratch.keep(
                _assign_blocks(_find_minority_members(prefix_stars), block_shingles)
            )
            component_maps.append(
                connected_components(
                    _verify_candidates(
                        _build_comparison_tiles(minority_members, prefix_stars),
                        texts,
                        config,
                    )
                )
            )
        return materialize(
            _build_duplicate_groups(
                sketched_docs, _assign_components(nodes, component_maps)
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all input columns, per document kept by `find_duplicate_groups`.

    Ties between rows with the same id and text go to the one whose other columns sort first as JSON.
    """
    canonical_keys = (
        find_duplicate_groups(docs, config)
        .where("kept")
        .select(identity()[0], "variant")
    )
    keyed_docs = docs.select(*identity(), F.struct("*").alias("row"))
    first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text")))
    deduplicated = keyed_docs.groupBy(*canonical_keys.columns).agg(
        first_row.alias("row")
    )
    return deduplicated.join(
        canonical_keys, canonical_keys.columns, "left_semi"
    ).select("row.*")


def _build_nodes(sketched_docs: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set. Frequent sets, likely originals, get lower ids."""
    shingle_sets = sketched_docs.where("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles"
    )
    shingle_sets = shingle_sets.agg(
        F.min(F.struct("id", "variant")).alias("first"),
        F.first("buckets").alias("buckets"),
        F.floor(F.log2(F.count("*"))).alias("fame"),
    )
    return shingle_sets.withColumn(
        "node", F.monotonically_increasing_id() - F.shiftleft("fame", 56)
    )


def _semi_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    return lookup_join(left, right.select(join_key).distinct(), join_key, "left_semi")


def _assign_components(nodes: DataFrame, component_maps: list[DataFrame]) -> DataFrame:
    """Add each node's `component` by applying the component mappings in order."""
    nodes = nodes.withColumn("component", F.col("node"))
    for component_map in component_maps:
        nodes = lookup_join(
            nodes, component_map.toDF("component", "merged"), "component"
        )
        nodes = nodes.withColumn("component", F.coalesce("merged", "component")).drop(
            "merged"
        )
    return nodes


def _build_stars(bucket_members: DataFrame) -> DataFrame:
    """Return (centre, node, n_shingles) for every node in a shared `bucket`, including centres."""
    centres = bucket_members.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.count("*").alias("n")
    )
    star_members = lookup_join(
        bucket_members, centres.where("n > 1"), "bucket", "inner"
    )
    return star_members.select("centre", "node", "n_shingles").distinct()


def _assign_blocks(stars: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each star, adding its number of `blocks` and each node's `block`."""
    node_cost = F.least(F.col("n_shingles") + NODE_SHINGLES, F.lit(block_shingles // 4))
    n_blocks = F.ceil(F.sum(node_cost) / block_shingles).cast("int").alias("blocks")
    star_members = lookup_join(
        stars, stars.groupBy("centre").agg(n_blocks), "centre", "inner"
    )
    return star_members.withColumn("block", F.pmod(F.hash("node"), "blocks"))


def _find_minority_members(star_members: DataFrame) -> DataFrame:
    """Return the members outside the largest component of their star."""
    largest_component = F.max(F.struct("count", "component"))["component"].alias("main")
    main_components = (
        star_members.groupBy("centre", "component")
        .count()
        .groupBy("centre")
        .agg(largest_component)
    )
    minority_members = lookup_join(star_members, main_components, "centre").where(
        "component != main"
    )
    return minority_members.select("centre", "node", "n_shingles", "component")


def _build_prefix_filter_buckets(
    texts: DataFrame, config: SimilarityConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Assign each node a `bucket` per shingle that could be the rarest it shares with a match.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by the suffix
    length (`rest`) of either set from their rarest common shingle. Only a prefix of each set
    therefore needs to be indexed (Xiao, Wang, Lin and Yu, WWW 2008).
    """

    def compute_shingle_lists(texts: pa.Array) -> pa.Array:
        shingles, sizes = compute_shingle_sets(texts, config.shingle_words)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), shingles.view(np.int64)
        )

    size = F.col("n_shingles")
    suffix_length = F.col("rest")
    threshold_pct = config.percent
    shingle_sets = scratch.keep(
        texts.select(
            "node", apply_text_udf(compute_shingle_lists, "array<bigint>").alias("set")
        )
    )
    shingle_sets = shingle_sets.withColumn("n_shingles", F.size("set").cast("long"))
    postings = shingle_sets.select("node", size, F.explode("set").alias("bucket"))
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy("count", "bucket")
    )
    with_frequency = lookup_join(postings, postings.groupBy("bucket").count(), "bucket")
    ranked = with_frequency.withColumn("rest", size - frequency_rank + 1)
    prefixes = scratch.keep(
        ranked.where(
            (F.col("count") > 1) & (100 * suffix_length >= threshold_pct * size)
        )
    )
    min_sizes = prefixes.groupBy("bucket").agg(F.min(size).alias("smallest"))
    can_meet_threshold = (100 + threshold_pct) * suffix_length >= threshold_pct * (
        size + F.col("smallest")
    )
    return lookup_join(prefixes, min_sizes, "bucket").where(can_meet_threshold)


def _build_comparison_tiles(
    minority_members: DataFrame, star_members: DataFrame
) -> DataFrame:
    """Build a tile for every pair of a minority block and a member block within each star."""

    def replicate_to_tiles(
        side: DataFrame, other_side: DataFrame, tile_id: Column, is_probe: bool
    ) -> DataFrame:
        block_counts = other_side.select(
            "centre", F.col("blocks").alias("others")
        ).distinct()
        members = lookup_join(side, block_counts, "centre", "inner")
        members = members.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("others") - 1))
        )
        return members.withColumns({"tile": tile_id, "probes": F.lit(is_probe)})

    probe_side = replicate_to_tiles(
        minority_members, star_members, F.array("block", "other"), is_probe=True
    )
    return probe_side.unionByName(
        replicate_to_tiles(
            star_members, minority_members, F.array("other", "block"), is_probe=False
        )
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    texts = docs.select(*identity(), "text")
    node_keys = nodes.select("node", "first.*")
    return (
        lookup_join(texts, node_keys, ["id", "variant"], "inner")
        .select("node", valid_utf8_text())
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough edges to connect all components that have matching members in the same tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("component")
        components = tile["component"].to_numpy()
        is_probe = tile["probes"].to_numpy()
        shingles, sizes = compute_shingle_sets(
            tile["text"].combine_chunks(), config.shingle_words
        )
        roots = _merge_components(
            components.copy(), shingles, sizes, is_probe, config.percent
        )
        return pa.table(
            {
                "component": components[roots != components],
                "root": roots[roots != components],
            }
        )

    candidates = candidates.select("centre", "tile", "node", "component", "probes")
    tiles = lookup_join(candidates, texts, "node", "inner").groupBy("centre", "tile")
    return tiles.applyInArrow(verify_tile, "component long, root long")


def _merge_components(
    roots: np.ndarray,
    shingles: np.ndarray,
    sizes: np.ndarray,
    is_probe: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Merge the components of each probe set and its matches in place, keeping the minimum root."""
    shingle_ids = pd.factorize(shingles)[0]
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    row_indices, (bit_indices, vocabulary) = lengths_to_row_indices(sizes)[
        is_shared
    ], pd.factorize(shingle_ids[is_shared])
    bitsets = np.zeros((len(sizes), width := len(vocabulary) // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        row_indices * width + (bit_indices >> 6),
        1 << (bit_indices & 63).view(np.uint64),
    )
    max_overlap = np.bincount(row_indices, minlength=len(sizes))

    is_pending = 100 * max_overlap >= threshold_pct * sizes
    for probe in np.flatnonzero(is_pending & is_probe):
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (roots != roots[probe]))
        if len(candidates):
            overlap = np.bitwise_count(bitsets[candidates] & bitsets[probe]).sum(
                axis=1, dtype=np.int64
            )
            is_match = 100 * overlap >= threshold_pct * (
                sizes[candidates] + sizes[probe] - overlap
            )
            matched_roots = roots[np.append(candidates[is_match], probe)]
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return roots


def _build_duplicate_groups(sketched_docs: DataFrame, nodes: DataFrame) -> DataFrame:
    canonical_docs = nodes.groupBy("component").agg(F.min("first").alias("keeper"))
    canonical_docs = lookup_join(nodes, canonical_docs, "component").select(
        "fingerprint", "keeper"
    )
    doc_key = F.struct("id", "variant")
    canonical_key = F.coalesce("keeper", doc_key)
    return lookup_join(sketched_docs, canonical_docs, "fingerprint").select(
        F.nullif("id", F.lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "n_shingles",
        F.nullif(canonical_key["id"], F.lit(NULL_ID_SENTINEL)).alias("component_id"),
        (canonical_key == doc_key).alias("kept"),
        "variant",
    )
