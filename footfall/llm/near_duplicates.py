"""Near-duplicate detection using locality-sensitive hashing (LSH) on SetSketch registers.

1. Sketch each document's shingle set, and deduplicate documents with identical sets.
2. Bucket documents that match on a band of registers. Each bucket is merged into the *candidate
   group* of its best-connected member (the centre), so a document is shuffled once per group
   rather than once per band.
3. Find the edges within each group: a joint likelihood estimate prunes unlikely pairs, and the
   rest are verified against the full sets. Pairs that are already connected are skipped, so the
   output is only a spanning forest.
4. Split any group too large for one task into tiles that each include its centre. This connects
   most of the group at linear cost. Members outside its largest component are then compared with
   all other members, tile by tile, so no candidate pair is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from footfall.functions.sql import columns
from footfall.llm import set_sketch
from footfall.llm.arrays import (
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    reduce_lists,
)
from footfall.llm.documents import (
    Batches,
    to_binary_array,
    chunks,
    deduplicate_by_id,
    flatten_to_bytes,
    has_duplicate_ids,
    map_batches,
    text_slices,
)
from footfall.llm.sieve import bloom_prefilter
from footfall.llm.words import (
    SHINGLE_WORDS,
    HashLists,
    deduplicate_hashes,
    build_shingles,
    hash_whitespace_words,
)
from footfall.plans.components import connected_components
from footfall.plans.lineage import materialise

# Fixed cost of each tile member, measured in shingles and added to its own shingle count.
_MEMBER_OVERHEAD = 500
# Reject a pair if its estimated similarity is e^18 times as likely as the threshold (six sigma).
_REJECTION_LOG_RATIO = 18.0
_SHINGLE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    The probability that a pair at the threshold shares no band is at most
    ``(1 - threshold ** band_registers) ** bands``, which is 1.2e-8 by default.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = SHINGLE_WORDS
    bands: int = 48
    band_registers: int = 4
    tile_shingles: int = 500_000

    @property
    def registers(self) -> int:
        """Number of registers per sketch."""
        return self.bands * self.band_registers

    @property
    def band_bytes(self) -> int:
        """Size of a band in bytes."""
        return self.band_registers * set_sketch.REGISTER_DTYPE.itemsize

    def sets(self, texts: pa.Array) -> HashLists:
        """Return the distinct shingle hashes of each text."""
        return deduplicate_hashes(
            build_shingles(hash_whitespace_words(texts), self.shingle_words)
        )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that
    document is marked ``kept``. Text shorter than a shingle counts as a single shingle. Null, empty
    or blank text matches nothing. Rows with a null id are skipped, ids are deduplicated, other
    columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    schema = "doc_id bigint, n_shingles bigint, digest binary, registers binary"
    sketches = materialise(
        map_batches(docs, partial(_sketch_batches, settings), schema), "sketches"
    )
    unique_sketches = materialise(_deduplicate_sketches(sketches), "originals")
    duplicate_digests = unique_sketches.filter("copies > 1").selectExpr(
        "digest", "doc_id AS b"
    )
    exact_edges = sketches.join(duplicate_digests, "digest").selectExpr(
        "doc_id AS a", "b"
    )
    groups = materialise(_build_candidate_groups(unique_sketches, settings), "circles")
    members = materialise(
        _load_member_sets(docs, sketches, groups, settings), "members"
    )

    components = connected_components(
        exact_edges.union(
            _find_duplicate_edges(_build_star_tiles(groups), members, settings)
        )
    )
    large_groups = groups.filter("tiles > 1")
    residual_tiles = _build_residual_tiles(large_groups, components, settings)
    if residual_tiles is not None:
        residual_edges = _find_duplicate_edges(
            residual_tiles, bloom_prefilter(members, large_groups), settings
        )
        components = connected_components(residual_edges.union(components))

    min_ids = components.groupBy("component").agg(*columns(least="min(node)"))
    node_labels = components.join(materialise(min_ids, "names"), "component")
    return (
        sketches.join(node_labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr("doc_id", "n_shingles", "coalesce(least, doc_id) AS component_id")
        .selectExpr("*", "doc_id = component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group, with all its columns.

    Rows with a null id are dropped and ids are deduplicated. The ids to drop are materialised
    first so that Spark knows their size and, if they are small enough to broadcast, can run the
    anti join without shuffling any text.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, settings).filter("NOT kept").select("doc_id")
    )
    duplicate_ids = materialise(duplicate_ids, "duplicates")
    docs = docs.filter("doc_id IS NOT NULL")
    if has_duplicate_ids(docs):
        aggregations = columns(row="max_by(struct(*), coalesce(string(text), ''))")
        docs = docs.groupBy("doc_id").agg(*aggregations).select("row.*")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _sketch_batches(settings: SimilaritySettings, batches: Batches) -> Batches:
    for doc_ids, texts in chunks(batches):
        shingle_sets = settings.sets(texts)
        registers = set_sketch.sketch_sets(shingle_sets, settings.registers).ravel()
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_shingles": shingle_sets.sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingle_sets[i]) for i in range(len(texts))
                ],
                "registers": to_binary_array(
                    registers, np.arange(len(texts) + 1) * settings.registers
                ),
            }
        )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep the lowest-id document per non-empty shingle set, and count the set's ``copies``."""
    first_exprs = {name: f"first({name})" for name in ("n_shingles", "registers")}
    aggregations = columns(doc_id="min(doc_id)", copies="count(*)", **first_exprs)
    return sketches.filter("n_shingles > 0").groupBy("digest").agg(*aggregations)


def _build_candidate_groups(
    unique_sketches: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the members of each candidate group, with its ``centre`` and number of ``tiles``."""
    band_bytes = settings.band_bytes
    bands = unique_sketches.selectExpr(
        "doc_id",
        "n_shingles",
        "registers",
        f"explode(sequence(0, {settings.bands - 1})) AS band",
    ).selectExpr(
        "doc_id",
        f"n_shingles + {_MEMBER_OVERHEAD} AS weight",
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    bucket_sizes = (
        bands.groupBy("bucket").agg(*columns(size="count(*)")).filter("size > 1")
    )
    collisions = bands.join(materialise(bucket_sizes, "buckets"), "bucket").selectExpr(
        "bucket",
        "doc_id",
        "weight",
        "sum(size - 1) OVER (PARTITION BY doc_id) AS contacts",
    )
    collisions = materialise(collisions, "shared")
    centres = collisions.groupBy("bucket").agg(
        *columns(centre="max_by(doc_id, (contacts, ~doc_id))")
    )
    joined = collisions.join(materialise(centres, "centres"), "bucket")
    groups = materialise(
        joined.select("centre", "doc_id", "weight").distinct(), "joined"
    )
    tile_counts = groups.groupBy("centre").agg(
        *columns(tiles=f"ceil(sum(weight) / {settings.tile_shingles})")
    )
    return groups.join(materialise(tile_counts, "tiles"), "centre")


def _load_member_sets(
    docs: DataFrame,
    sketches: DataFrame,
    groups: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Return the registers and full shingle set of every document in a candidate group."""

    def add_shingle_sets(batches: Batches) -> Batches:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                shingle_sets = settings.sets(batch["text"][rows])
                yield batch[rows].set_column(
                    1,
                    "hashes",
                    to_binary_array(shingle_sets.hashes, shingle_sets.bounds),
                )

    registers = bloom_prefilter(sketches.select("doc_id", "registers"), groups)
    member_registers = registers.join(groups, "doc_id", "left_semi")
    schema = "doc_id bigint, hashes binary, registers binary"
    return map_batches(
        bloom_prefilter(docs, groups).join(member_registers, "doc_id"),
        add_shingle_sets,
        schema,
    )


def _build_star_tiles(groups: DataFrame) -> DataFrame:
    """Assign each member to one tile of its group, and replicate the centre to every tile."""
    member_tile_expr = "array(pmod(xxhash64(centre, doc_id), tiles))"
    return groups.selectExpr(
        "centre",
        f"explode(if(doc_id = centre, sequence(0, tiles - 1), {member_tile_expr})) AS tile",
        "doc_id",
        "doc_id AS component",
    )


def _build_residual_tiles(
    groups: DataFrame, components: DataFrame, settings: SimilaritySettings
) -> DataFrame | None:
    """Build tiles that pair each member outside its group's largest component with all others.

    The tiles form a grid. Every member is replicated across one column, and members outside the
    largest component also across one row. Returns ``None`` if no group was split.
    """
    if groups.isEmpty():
        return None
    members = groups.join(
        components.toDF("doc_id", "found"), "doc_id", "left"
    ).selectExpr(
        "centre", "tiles", "doc_id", "weight", "coalesce(found, doc_id) AS component"
    )
    height_expr = f"ceil((sum(weight) - max(weight)) / {settings.tile_shingles})"
    grids = (
        members.groupBy("centre", "component")
        .agg(*columns(weight="sum(weight)"))
        .groupBy("centre")
        .agg(
            *columns(
                largest="max_by(component, (weight, component))", height=height_expr
            )
        )
        .filter("height > 0")
    )
    column_tiles = "sequence(pmod(xxhash64(doc_id), tiles), height * tiles - 1, tiles)"
    row_start = "pmod(hash(doc_id), height) * tiles"
    row_and_column_tiles = (
        f"array_union({column_tiles}, sequence({row_start}, {row_start} + tiles - 1))"
    )
    return members.join(materialise(grids, "grids"), "centre").selectExpr(
        "centre",
        f"explode(if(component = largest, {column_tiles}, {row_and_column_tiles})) AS tile",
        "doc_id",
        "component",
    )


def _find_duplicate_edges(
    tiles: DataFrame, members: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, settings)

    grouped = tiles.join(members, "doc_id").groupBy("centre", "tile")
    return grouped.applyInArrow(find_edges, "a bigint, b bigint")


def _find_tile_edges(tile: pa.Table, settings: SimilaritySettings) -> pa.Table:
    """Return enough verified edges to connect all near duplicates within a tile."""
    doc_ids = tile["doc_id"].to_numpy()
    component = tile["component"].to_numpy().copy()
    data, offsets = flatten_to_bytes(tile["hashes"].combine_chunks())
    shingle_sets = HashLists(data.view(np.uint64), offsets // 8)
    registers, _ = flatten_to_bytes(tile["registers"].combine_chunks())
    registers = registers.view(set_sketch.REGISTER_DTYPE).reshape(len(doc_ids), -1)
    sizes = shingle_sets.sizes
    edge_batches = [np.empty((0, 2), np.int64)]
    # Process the centre first: it has the most matches, and pairs among them can then be skipped.
    order = np.argsort(doc_ids != tile["centre"][0].as_py(), kind="stable")
    for position, query in enumerate(order[:-1]):
        candidates = order[position + 1 :]
        candidates = candidates[component[candidates] != component[query]]
        if len(candidates) and len(
            candidates := _filter_candidates(
                query, candidates, registers, sizes, settings
            )
        ):
            matches = candidates[
                _meets_jaccard_threshold(
                    query, candidates, shingle_sets, settings.threshold
                )
            ]
            matched_components, first_indices = np.unique(
                component[matches], return_index=True
            )
            component[np.isin(component, matched_components)] = component[query]
            edge_batches.append(
                doc_ids[
                    np.column_stack(
                        [np.full(len(first_indices), query), matches[first_indices]]
                    )
                ]
            )
    edges = np.concatenate(edge_batches)
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})


def _filter_candidates(
    query: int,
    candidates: np.ndarray,
    registers: np.ndarray,
    sizes: np.ndarray,
    settings: SimilaritySettings,
) -> np.ndarray:
    """Return the ``candidates`` that share a band with ``query`` and may reach the threshold."""
    bands = registers.view(f"S{settings.band_bytes}")
    candidates = candidates[(bands[candidates] == bands[query]).any(axis=1)]
    similarities = np.linspace(0, float(settings.threshold), 16)
    log_likelihoods = set_sketch.log_likelihoods(
        registers[query],
        sizes[query],
        registers[candidates],
        sizes[candidates],
        similarities,
    )
    return candidates[
        log_likelihoods.max(axis=1) - log_likelihoods[:, -1] < _REJECTION_LOG_RATIO
    ]


def _meets_jaccard_threshold(
    query: int, candidates: np.ndarray, shingle_sets: HashLists, threshold: Fraction
) -> np.ndarray:
    """Check each candidate's exact Jaccard similarity to ``query`` using integer arithmetic."""
    query_hashes = shingle_sets[query]
    sizes = shingle_sets.sizes[candidates]
    intersection_sizes = np.empty(len(candidates), np.int64)
    for batch in slice_by_size(sizes, _SHINGLE_BATCH_SIZE):
        candidate_hashes = shingle_sets.hashes[
            concat_ranges(shingle_sets.bounds[candidates[batch]], sizes[batch])
        ]
        is_shared = (
            query_hashes.take(
                np.searchsorted(query_hashes, candidate_hashes), mode="clip"
            )
            == candidate_hashes
        )
        intersection_sizes[batch] = reduce_lists(
            np.add, is_shared.astype(np.int64), sizes_to_offsets(sizes[batch])
        )
    return threshold.denominator * intersection_sizes >= threshold.numerator * (
        len(query_hashes) + sizes - intersection_sizes
    )
