"""Co-occurrence counts for products viewed in the same session.

Short sessions are exploded directly into product pairs. That is quadratic in session length, so
long sessions (e.g. crawlers) are handled separately. Products with an identical set of long
sessions form an equivalence group (the ``twins`` column), and only the first few by name can reach
a top-N list through those sessions. These candidates are counted with a tiled matrix multiplication,
where each tile emits only its top pairs and those also found in short sessions. The result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.functions.events import IS_LOGOUT, IS_PRODUCT_VIEW
from footfall.functions.sql import columns
from footfall.operators.events import product_views
from footfall.operators.metrics import TOP_N
from footfall.operators.sessions import SESSION_NO
from footfall.plans.lineage import materialise
from footfall.plans.lookups import join_lookup
from footfall.plans.ranking import numbered, get_top_n_per_group
from footfall.plans.timeline import Timeline
from footfall.runtime import add_library_to_pythonpath

SHORT_SESSION_PRODUCTS = 32
TILE_PRODUCTS = 2_048

_TILE_VIEWS = 4_000_000
_SESSION_BATCH_SIZE = 1_024
_SESSION_KEYS = ["user_id", "session_no"]
_PAIR_KEYS = ["product", "other_product"]
_CELL_KEYS = ["number", "other_number"]
_TILE_KEYS = ["block", "other_block", "layer"]


def find_co_viewed_products(
    events: DataFrame,
    top: int = TOP_N,
    short_session_limit: int = SHORT_SESSION_PRODUCTS,
    tile_products: int = TILE_PRODUCTS,
) -> DataFrame:
    """Return each product's ``top`` co-viewed products by session count, breaking ties by name."""
    session_events = events.filter(f"{IS_PRODUCT_VIEW} OR {IS_LOGOUT}")
    sessionised_views = product_views(
        Timeline.of(session_events).running(session_events, session_no=SESSION_NO)
    )
    views = materialise(
        sessionised_views.select(*_SESSION_KEYS, "product").distinct(), "session-views"
    )
    long_sessions = materialise(
        views.groupBy(*_SESSION_KEYS).count().filter(f"count > {short_session_limit}"),
        "long",
    )

    short_pairs = materialise(
        _count_pairs(views.join(long_sessions, _SESSION_KEYS, "left_anti")),
        "short-pairs",
    )
    pair_counts = _add_long_sessions(
        short_pairs,
        views.join(long_sessions, _SESSION_KEYS, "left_semi"),
        top,
        tile_products,
    )
    top_pairs = get_top_n_per_group(
        pair_counts, ["product"], "sessions DESC, other_product", top
    )
    return top_pairs.select("product", "place", "other_product", "sessions")


def _count_pairs(views: DataFrame) -> DataFrame:
    return (
        views.groupBy(*_SESSION_KEYS)
        .agg(*columns(products="collect_list(product)"))
        .selectExpr("products", "explode(products) AS product")
        .selectExpr(
            "product", "explode(array_remove(products, product)) AS other_product"
        )
        .groupBy(*_PAIR_KEYS)
        .agg(*columns(sessions="count(*)"))
    )


def _add_long_sessions(
    short_pairs: DataFrame, views: DataFrame, top: int, side: int
) -> DataFrame:
    """Return total counts for ``short_pairs`` and for each product's top long-session pairs."""
    fingerprint_exprs = (
        f"bit_xor(xxhash64({seed}, user_id, session_no)) AS h{seed}" for seed in (0, 1)
    )
    products = views.groupBy("product").agg(
        *columns(twins=f"struct({', '.join(fingerprint_exprs)})")
    )
    products = materialise(products, "twins")
    # Keep ``top + 1`` throughout, since a product may appear in its own top-N list.
    candidates = numbered(
        get_top_n_per_group(products, ["twins"], "product", top + 1), "product"
    )
    product_indices = candidates.selectExpr("product", "row_no - 1 AS number")
    group_representatives = candidates.filter("place = 1").selectExpr(
        "twins", "row_no - 1 AS number"
    )
    representative_indices = products.join(group_representatives, "twins").drop("twins")

    indexed_pairs = short_pairs.join(representative_indices, "product", "left").join(
        representative_indices.toDF("other_product", "other_number"),
        "other_product",
        "left",
    )
    indexed_views = join_lookup(views, product_indices, ["product"])
    cell_counts = _tile_counts(
        indexed_views, indexed_pairs.select(*_CELL_KEYS).dropna(), top + 1, side
    )
    cell_counts = materialise(
        cell_counts.groupBy(*_CELL_KEYS).agg(*columns(together="sum(together)")),
        "cells",
    )
    top_long_pairs = (
        get_top_n_per_group(
            cell_counts, ["number"], "together DESC, other_number", top + 1
        )
        .join(product_indices.toDF("other_product", "other_number"), "other_number")
        .join(representative_indices, "number")
        .filter("product <> other_product")
    )
    return (
        indexed_pairs.join(cell_counts, _CELL_KEYS, "left")
        .selectExpr(*_PAIR_KEYS, "sessions + coalesce(together, 0) AS together")
        .union(top_long_pairs.select(*_PAIR_KEYS, "together"))
        .groupBy(*_PAIR_KEYS)
        .agg(*columns(sessions="max(together)"))
    )


def _tile_counts(
    views: DataFrame, required_cells: DataFrame, leaders: int, side: int
) -> DataFrame:
    """Return partial co-view counts (``together``) per product index pair, for the caller to sum.

    If a product block has too many views for one task, sessions are hashed into buckets (``layer``).
    A bucket cannot determine the overall top pairs, so it emits all its counts; at that size the
    output is still smaller than the input.
    """
    session_blocks = views.groupBy(
        *_SESSION_KEYS, *columns(block=f"number div {side}")
    ).agg(*columns(places=f"collect_list(int(number % {side}))"))
    session_blocks = materialise(session_blocks, "session-blocks")
    block_sizes = session_blocks.groupBy("block").agg(
        *columns(views="sum(size(places))")
    )
    num_buckets = math.ceil(
        block_sizes.selectExpr("coalesce(max(views), 1)").first()[0] / _TILE_VIEWS
    )

    def count_co_views(
        tile_key: tuple, sessions: pa.Table, cells: pa.Table
    ) -> pa.Table:
        tile_offsets = [side * block.as_py() for block in tile_key[:2]]
        return _count_tile(
            sessions, cells, tile_offsets, side, leaders if num_buckets == 1 else side
        )

    block_pairs = session_blocks.join(
        session_blocks.toDF(*_SESSION_KEYS, "other_block", "other_places"),
        _SESSION_KEYS,
    ).selectExpr(
        "* EXCEPT (user_id, session_no)",
        f"pmod(hash(user_id, session_no), {num_buckets}) AS layer",
    )
    required_tile_cells = required_cells.distinct().selectExpr(
        "*",
        f"number div {side} AS block",
        f"other_number div {side} AS other_block",
        f"explode(sequence(0, {num_buckets - 1})) AS layer",
    )
    add_library_to_pythonpath(views.sparkSession)
    tiles = block_pairs.groupBy(*_TILE_KEYS).cogroup(
        required_tile_cells.groupBy(*_TILE_KEYS)
    )
    return tiles.applyInArrow(
        count_co_views, "number bigint, other_number bigint, together bigint"
    )


def _count_tile(
    sessions: pa.Table,
    required_cells: pa.Table,
    tile_offsets: list[int],
    side: int,
    leaders: int,
) -> pa.Table:
    counts = np.zeros((side, side), np.int32)
    for batch in sessions.to_batches(_SESSION_BATCH_SIZE):
        incidence = np.zeros((2, len(batch), side), np.float32)
        for matrix, indices in zip(incidence, (batch["places"], batch["other_places"])):
            matrix[
                pc.list_parent_indices(indices).to_numpy(), indices.flatten().to_numpy()
            ] = 1
        counts += (incidence[0].T @ incidence[1]).astype(np.int32)

    output_mask = np.zeros(counts.shape, bool)
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    output_mask[
        nonzero_rows[:, None],
        np.argsort(-counts[nonzero_rows], axis=1, kind="stable")[:, :leaders],
    ] = True
    output_mask[
        tuple(
            required_cells[name].to_numpy() - offset
            for name, offset in zip(_CELL_KEYS, tile_offsets)
        )
    ] = True
    local_indices = np.nonzero(output_mask & (counts > 0))
    product_indices = {
        name: indices + offset
        for name, indices, offset in zip(_CELL_KEYS, local_indices, tile_offsets)
    }
    return pa.table(
        {**product_indices, "together": counts[local_indices].astype(np.int64)}
    )
