"""Distributed solver for ``x = b + P x``, with the sparse transition matrix P in a DataFrame.

The unknowns are partitioned into blocks that a single task can solve exactly. This is the block
Jacobi preconditioner for restarted GMRES (Saad and Schultz, 1986), whose iteration count depends on
the coupling between blocks rather than on the length of a random walk through the matrix. Only
inner products are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.functions.sql import columns
from footfall.plans.lineage import materialise
from footfall.runtime import add_library_to_pythonpath

BLOCK_STATES = 1_000
TOLERANCE = 1e-12

_INITIAL_BASIS_SIZE = 30
# Rounding error limits the residual reduction per cycle; each restart gains the same factor again.
_RESIDUAL_REDUCTION_PER_CYCLE = 1e-7


def solve_chain(
    constants: DataFrame,
    transitions: DataFrame,
    block_size: int = BLOCK_STATES,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Solve for each ``state``'s ``value``, exactly zero if no nonzero constant is reachable.

    ``constants`` (``state``, ``value``) must cover every state, and ``transitions`` has ``state``,
    ``next_state`` and ``chance``. All random walks must terminate. The solver has converged once
    another block Jacobi sweep would change no value by more than ``tolerance``.
    """
    add_library_to_pythonpath(constants.sparkSession)
    num_blocks = max(math.ceil(constants.count() / block_size), 1)
    transitions_with_block = transitions.selectExpr(
        "*", f"pmod(xxhash64(state), {num_blocks}) AS block"
    )
    is_intra_block = f"block = pmod(xxhash64(next_state), {num_blocks})"
    diagonal_blocks = transitions_with_block.filter(is_intra_block).toDF(
        "origin", "target", "weight", "inner_block"
    )

    def run_jacobi_sweep(values: DataFrame, rhs: DataFrame) -> DataFrame:
        """Add ``swept``: each block's solution with the states outside it fixed at ``values``."""
        block_rhs = (
            transitions_with_block.filter(f"NOT ({is_intra_block})")
            .join(values.selectExpr("state AS next_state", "value"), "next_state")
            .selectExpr("state", "chance * value AS value")
            .unionByName(rhs)
            .groupBy("state")
            .agg(
                *columns(
                    value="sum(value)", block=f"pmod(xxhash64(state), {num_blocks})"
                )
            )
        )
        cogrouped = block_rhs.groupBy("block").cogroup(
            diagonal_blocks.groupBy("inner_block")
        )
        return values.join(
            cogrouped.applyInArrow(_solve_block, "state string, swept double"), "state"
        )

    zeros = constants.selectExpr("state", "0d AS value")
    max_basis_size = _INITIAL_BASIS_SIZE
    values = run_jacobi_sweep(zeros, constants).selectExpr("state", "swept AS value")
    while True:
        estimate = run_jacobi_sweep(values, constants).selectExpr(
            "state", "value", "swept - value AS residual"
        )
        estimate = materialise(estimate, "solution")
        norms = estimate.selectExpr(
            "max(abs(residual))", "sqrt(sum(residual * residual))"
        )
        max_residual, residual_norm = norms.first()
        if max_residual is None or max_residual <= tolerance:
            return estimate.drop("residual")
        values = _run_gmres_cycle(
            estimate,
            residual_norm,
            max_basis_size,
            lambda vector: run_jacobi_sweep(vector, zeros),
        )
        # Grow the Krylov basis on each restart to prevent stagnation.
        max_basis_size *= 2


def _run_gmres_cycle(
    estimate: DataFrame,
    residual_norm: float,
    max_basis_size: int,
    sweep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run one GMRES cycle and return the minimum-residual solution over its Krylov subspace."""
    vectors = estimate.selectExpr(
        "state", "value AS start", f"array(residual / {residual_norm}d) AS basis"
    )
    hessenberg = np.zeros((1, 0))
    while True:
        swept = sweep(vectors.selectExpr("*", "element_at(basis, -1) AS value"))
        augmented = swept.selectExpr(
            "state", "start", "array_append(basis, value - swept) AS basis"
        )
        augmented = materialise(augmented, "basis")
        *projections, squared_norm = _compute_inner_products(augmented)
        orthogonal_norm = math.sqrt(
            max(squared_norm - np.dot(projections, projections), 0)
        )
        hessenberg = np.column_stack(
            [np.pad(hessenberg, ((0, 1), (0, 0))), [*projections, orthogonal_norm]]
        )
        e1 = np.eye(len(hessenberg))[0]
        weights = np.linalg.lstsq(hessenberg, e1)[0]
        relative_residual = np.linalg.norm(hessenberg @ weights - e1)
        if (
            relative_residual < _RESIDUAL_REDUCTION_PER_CYCLE
            or len(weights) == max_basis_size
        ):
            correction = _linear_combination_expr(np.append(residual_norm * weights, 0))
            return augmented.selectExpr("state", f"start + {correction} AS value")
        next_vector = _linear_combination_expr(
            np.append(np.negative(projections), 1) / orthogonal_norm
        )
        basis_expr = (
            f"array_append(slice(basis, 1, {len(weights)}), {next_vector}) AS basis"
        )
        vectors = augmented.selectExpr("state", "start", basis_expr)


def _compute_inner_products(vectors: DataFrame) -> list[float]:
    """Return the inner product of each vector in ``basis`` with the last one."""
    products = "transform(basis, entry -> entry * element_at(basis, -1))"
    terms = vectors.selectExpr(f"posexplode({products}) AS (place, term)")
    return [total for _, total in sorted(terms.groupBy("place").sum("term").collect())]


def _linear_combination_expr(weights: np.ndarray) -> str:
    weight_literals = ", ".join(f"{float(weight)!r}d" for weight in weights)
    terms = (
        f"zip_with(basis, array({weight_literals}), (entry, factor) -> entry * factor)"
    )
    return f"aggregate({terms}, 0d, (total, term) -> total + term)"


def _solve_block(rhs: pa.Table, transitions: pa.Table) -> pa.Table:
    rhs = rhs.sort_by("state")
    states = rhs["state"]
    values = rhs["value"].to_numpy()
    matrix = np.zeros((len(states), len(states)))
    indices = tuple(
        pc.index_in(transitions[name], states).to_numpy()
        for name in ("origin", "target")
    )
    matrix[indices] = transitions["weight"].to_numpy()
    solution = np.linalg.solve(np.eye(len(states)) - matrix, values)

    # States that cannot reach a nonzero right-hand side get an exact zero, free of rounding error.
    visited = frontier = values != 0
    while frontier.any():
        frontier = matrix[:, frontier].any(axis=1) & ~visited
        visited = visited | frontier
    return pa.table({"state": states, "swept": np.where(visited, solution, 0.0)})
