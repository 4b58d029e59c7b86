"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Sets are bucketed into bands of similar size, and bands are partitioned into strips of bounded size. A
tile is a pair of strips from the same or adjacent bands. Within a tile, signature popcounts give an
upper bound on each overlap, and only pairs that pass this filter are intersected.

Tiling the whole corpus would be quadratic, so three lossless pruning steps run first:

1. Deduplicate identical sets, keeping the one with the smallest document id.
2. Prune sets that have too many unique shingles to reach the similarity threshold.
3. Group the rest into blocks by their rarest shingles (the prefix filter of Chaudhuri, Ganti and
   Kaushik, 2006). Similar sets always share a block, so tiles are only built within blocks.

Shingles are compared by their 64-bit hashes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.llm.batches import map_texts
from tallyhawk.llm.corpus import scratch, filter_by_ids, exclude_ids
from tallyhawk.llm.shingle_sets import shingle_sets, find_similar_pairs_in_tile
from tallyhawk.operators.graph import connected_components
from tallyhawk.sources.workspace import as_parquet

_MaterializeFn = Callable[[DataFrame], DataFrame]

# A set uses one strip slot per this many shingles, which limits a strip to a few megabytes.
_SHINGLES_PER_PLACE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    ``strip_size`` is the number of sets along one side of a tile. It does not affect the results.
    """

    width: int = 5
    percent: int = 80
    strip_size: int = 512

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100 or self.strip_size < 1:
            raise ValueError(
                "width and strip_size must be positive, and percent between 1 and 100"
            )

    def least_overlap(self) -> Column:
        """Return the minimum number of shingles a set must share with another set to match it."""
        return F.expr(f"(n_shingles * {self.percent} + 99) div 100")

    def band(self) -> Column:
        """Return the size band. Bands just exceed the largest size ratio that can match, so matches never skip one."""
        return F.floor(F.log("n_shingles") / (math.log(100 / self.percent) + 1e-6))

    def strips_needed(self) -> Column:
        """Return an aggregate expression for the number of strips a group of sets needs."""
        return F.ceil(
            F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE)) / self.strip_size
        )


class JoinResult(NamedTuple):
    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    spanning: bool = False,
) -> JoinResult:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    ``members`` has ``doc_id``, ``n_shingles`` and ``representative``, the smallest id with the same set.
    ``links`` has ``left_id < right_id``, both representatives, and ``n_shared``. If ``spanning``, edges not
    needed for connectivity may be omitted, so a large near-duplicate cluster is not expanded into all pairs.
    See ``find_near_duplicate_clusters`` for edge cases.
    """
    with scratch(docs.sparkSession) as materialize:
        profiles = materialize(_profile_documents(docs, config))
        valid_profiles = profiles.filter("digest IS NOT NULL")
        first_doc = F.min(F.struct("doc_id", "row", "n_shingles")).alias("first")
        representatives = materialize(
            valid_profiles.groupBy("digest").agg(first_doc).select("digest", "first.*")
        )
        joined = profiles.drop("probes").join(
            representatives.selectExpr(
                "digest", "doc_id AS first_id", "row AS first_row"
            ),
            "digest",
            "left",
        )
        members = as_parquet(
            joined.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(first_id, doc_id) AS representative",
                "nullif(row, first_row) AS row",
            )
        )
        deduped = exclude_ids(valid_profiles, members.filter("row IS NOT NULL"), "row")
        sets = materialize(
            _build_full_shingle_sets(
                filter_by_ids(
                    docs, _filter_candidates(deduped, representatives, config)
                ),
                config,
            )
        )
        links = as_parquet(
            _find_similar_pairs(
                _build_blocks(sets, config, materialize),
                sets,
                config,
                spanning,
                materialize,
            )
        )
    return JoinResult(members.drop("row"), links)


def find_near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the cluster) for each row of ``docs``.

    A text shorter than the shingle width is a single shingle. A null text, or one without words, has an
    empty set and never matches. Rows with a null id never match and get a null component. Long texts
    are not truncated, and the similarity threshold is inclusive. Duplicate rows get the same result;
    different texts with the same id are matched separately, which may merge their clusters. Other
    columns are ignored, and empty input gives an empty result.
    """
    members, links = jaccard_join(docs, config, spanning=True)
    components = as_parquet(
        connected_components(
            links.selectExpr("left_id AS node", "right_id AS neighbour")
        )
    )
    min_ids = as_parquet(
        components.groupBy("component").agg(F.min("node").alias("least_id"))
    )
    clusters = components.join(min_ids, "component").selectExpr(
        "node AS representative", "least_id"
    )
    labelled = members.join(clusters, "representative", "left")
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("least_id", "representative").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near duplicates, keeping the rows with each cluster's smallest id and all unmatched rows unchanged."""
    return exclude_ids(
        docs,
        find_near_duplicate_clusters(docs, config).filter("doc_id <> component_id"),
    )


def _profile_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's row id, set size, set digest and ``probes`` (its shingles in a fixed hash range).

    The range samples twice the fraction of shingles that a similar set may lack. That is enough to show
    that a unique text has no matches, at a fraction of the cost of counting every shingle.
    """
    max_probe_hash = 2**64 * min(100, 2 * (100 - config.percent) + 1) // 100 - 2**63 - 1

    def profile_batch(texts: pa.Array) -> dict[str, list]:
        sets = shingle_sets(texts, config.width)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "probes": [shingles[shingles <= max_probe_hash] for shingles in sets],
        }

    profiles = map_texts(
        docs,
        ["doc_id"],
        profile_batch,
        "n_shingles bigint, digest binary, probes array<bigint>",
    )
    digest = F.when(F.expr("n_shingles > 0 AND doc_id IS NOT NULL"), F.col("digest"))
    return profiles.withColumns(
        {"row": F.monotonically_increasing_id(), "digest": digest}
    )


def _filter_candidates(
    deduped: DataFrame, representatives: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the sets that can still reach the minimum overlap after excluding probes found in no other set."""
    probes = deduped.select("row", F.explode("probes").alias("shingle"))
    probe_counts = probes.groupBy("shingle").agg(
        F.min("row").alias("row"), F.count("*").alias("n_sets")
    )
    unique_counts = (
        probe_counts.filter("n_sets = 1")
        .groupBy("row")
        .agg(F.count("*").alias("n_own"))
    )
    max_overlap = F.expr("n_shingles - coalesce(n_own, 0)")
    return representatives.join(unique_counts, "row", "left").filter(
        max_overlap >= config.least_overlap()
    )


def _build_full_shingle_sets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batch(texts: pa.Array) -> dict[str, list]:
        return {"shingles": shingle_sets(texts, config.width)}

    sets = map_texts(
        docs.select("doc_id", "text").distinct(),
        ["doc_id"],
        shingle_batch,
        "shingles array<bigint>",
    )
    sets_with_size = sets.withColumn("n_shingles", F.size("shingles").cast("bigint"))
    return sets_with_size.withColumn("set_id", F.monotonically_increasing_id())


def _build_blocks(
    sets: DataFrame, config: SimilarityConfig, materialize: _MaterializeFn
) -> DataFrame:
    """Return rows of ``block``, ``set_id`` and ``n_shingles`` such that any two similar sets share a block.

    With shingles ordered from rare to common, two similar sets share a shingle in their prefixes, whose lengths
    follow from the minimum overlap. Each prefix shingle assigns its sets to the block of the most typical one
    (the leader). Near duplicates mostly share a leader, so they are compared in a few blocks, not once per shingle.
    """
    shingles = sets.select(
        "set_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("n_sets"), "shingle")
    set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = F.row_number().over(frequency_window)
    typicality = F.sum("n_sets").over(set_window) / F.col("n_shingles")
    ranked = shingles.join(shared_shingles, "shingle").withColumns(
        {"place": rank, "typicality": typicality}
    )
    prefixes = materialize(
        ranked.filter(F.col("place") >= config.least_overlap()).drop("place", "n_sets")
    )
    leaders = prefixes.groupBy("shingle").agg(
        F.max(F.struct("typicality", "set_id"))["set_id"].alias("block"),
        F.count("*").alias("n_sets"),
    )
    blocks = prefixes.join(materialize(leaders.filter("n_sets > 1")), "shingle")
    return materialize(blocks.select("block", "set_id", "n_shingles").distinct())


def _find_similar_pairs(
    blocks: DataFrame,
    sets: DataFrame,
    config: SimilarityConfig,
    spanning: bool,
    materialize: _MaterializeFn,
) -> DataFrame:
    """Find similar pairs within each block. If ``spanning``, first compare sets in large blocks with the leader only.

    Sets that match the leader are marked ``settled``: they are already connected, so they need not be
    compared with each other. A cluster of near duplicates of one text thus takes linear work at any size.
    """
    leader_links = materialize(
        _compare_tiles(
            _build_leader_tiles(blocks.filter(F.lit(spanning)), config, materialize),
            sets,
            config,
            True,
        )
    )
    flagged = blocks.join(
        leader_links.selectExpr("block", "set_id", "true AS settled"),
        ["block", "set_id"],
        "left",
    )
    tiles = _build_tiles(
        materialize(flagged.fillna({"settled": False})), config, materialize
    )
    links = (
        _compare_tiles(tiles, sets, config, spanning)
        .union(leader_links)
        .filter("one <> other")
    )
    return links.selectExpr(
        "least(one, other) AS left_id", "greatest(one, other) AS right_id", "n_shared"
    ).distinct()


def _compare_tiles(
    tiles: DataFrame, sets: DataFrame, config: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return the similar pairs in each tile ``(block, low, high)``, with the ``set_id`` from the higher strip."""

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, low, high = (part.as_py() for part in key)
        tile = tile.sort_by([("strip", "ascending"), ("doc_id", "ascending")])
        split_idx = (
            None if low == high else np.count_nonzero(tile["strip"].to_numpy() == low)
        )
        pairs = list(
            find_similar_pairs_in_tile(
                tile["shingles"].to_numpy(), split_idx, config.percent, spanning
            )
        )
        left, right, overlap = np.array(pairs, np.int64).reshape(-1, 3).T
        ids = tile["doc_id"].to_numpy().astype(np.int64)
        right_keys = {name: tile[name].take(right) for name in ("block", "set_id")}
        return pa.table(
            {**right_keys, "one": ids[left], "other": ids[right], "n_shared": overlap}
        )

    grouped = tiles.join(sets, "set_id").groupBy("block", "low", "high")
    return grouped.applyInArrow(
        compare_tile,
        "block bigint, set_id bigint, one bigint, other bigint, n_shared bigint",
    )


def _build_leader_tiles(
    blocks: DataFrame, config: SimilarityConfig, materialize: _MaterializeFn
) -> DataFrame:
    """For blocks with multiple strips, build tiles that pair the leader (as strip 0) with each strip."""
    large_blocks = materialize(
        blocks.groupBy("block")
        .agg(config.strips_needed().alias("n_strips"))
        .filter("n_strips > 1")
    )
    assigned = blocks.join(large_blocks, "block").withColumn(
        "strip", F.expr("1 + pmod(xxhash64(set_id), n_strips)")
    )
    leaders = large_blocks.selectExpr(
        "block",
        "block AS set_id",
        "0L AS strip",
        "explode(sequence(1, n_strips)) AS high",
    )
    return (
        assigned.selectExpr("block", "set_id", "strip", "strip AS high")
        .union(leaders)
        .withColumn("low", F.lit(0))
    )


def _build_tiles(
    blocks: DataFrame, config: SimilarityConfig, materialize: _MaterializeFn
) -> DataFrame:
    """Replicate each set to every tile ``(block, low, high)`` that includes its strip."""
    group_keys = ["block", "band", "settled"]
    banded = blocks.withColumn("band", config.band())
    strip_counts = banded.groupBy(*group_keys).agg(
        config.strips_needed().alias("n_strips")
    )

    # These window partitions have at most two rows per band.
    block_window = Window.partitionBy("block")
    strip_ranges = strip_counts.withColumn(
        "last", F.sum("n_strips").over(block_window.orderBy("band", "settled"))
    )
    strips = F.expr("sequence(last - n_strips + 1, last)")
    band_window = block_window.orderBy("band").rangeBetween(-1, 1)
    unsettled_strips = F.collect_list(F.when(~F.col("settled"), strips)).over(
        band_window
    )
    partner_strips = F.flatten(
        F.when(F.col("settled"), unsettled_strips).otherwise(
            F.collect_list(strips).over(band_window)
        )
    )
    strip_groups = materialize(strip_ranges.withColumn("partners", partner_strips))

    assigned = banded.join(strip_groups, group_keys).selectExpr(
        "block",
        "set_id",
        "last - pmod(xxhash64(set_id), n_strips) AS strip",
        "explode(partners) AS partner",
    )
    tile_keys = {
        "low": F.least("strip", "partner"),
        "high": F.greatest("strip", "partner"),
    }
    return assigned.withColumns(tile_keys).drop("partner")
