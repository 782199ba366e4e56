"""Solve a Markov chain's sparse linear system, ``x = constant + weights @ x``, using Spark joins.

Fixed-point iteration needs one shuffle per step of the walk, and a visitor who reloads a page ten thousand
times would need hundreds of thousands. Three exact techniques keep the number of shuffles small:

* self-loops are solved in closed form;
* every few steps, the optimal linear combination of those steps is applied (restarted GMRES, in the form
  of reduced rank extrapolation), which needs only their inner products;
* when convergence stalls, states are eliminated, at a cost independent of the chain's mixing time.

No iteration limit is needed: either the residual falls fivefold, or the system shrinks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from footfall.operators.closure import fundamental_matrix
from footfall.operators.frames import union_by_name
from footfall.operators.skew import Lookup, lookup
from footfall.workspace import Snapshot, ship_library, snapshot, table_snapshot

_STEPS_PER_CYCLE = 9
_STALL_THRESHOLD = 0.2
_BLOCK_STATES = 512
_ELIMINATIONS_PER_CYCLE = 4
# Initial limit on the fill-in (new terms) from eliminating one state. Doubles after each stalled cycle.
_INITIAL_ELIMINATION_BUDGET = 64
# Sentinel state with value 1, so that an equation's constant can be treated as a regular term.
_CONSTANT_STATE = -1


def solve_chain(
    states: DataFrame, terms: DataFrame, tolerance: float = 1e-12
) -> DataFrame:
    """Add ``value`` to ``states``, so that ``value[state] = constant + sum(weight * value[source])``.

    ``states`` has one row per ``state`` with its ``constant``, and ``terms`` has ``state``,
    ``source`` and ``weight``. The walk must terminate with probability 1. Every equation is satisfied
    within ``tolerance``, relative to its value where that exceeds 1. A state that depends on no non-zero
    constant gets exactly 0.
    """
    indexed_states = snapshot(
        states.withColumn("_number", monotonically_increasing_id())
    )
    for join_key in ("state", "source"):
        state_ids = indexed_states.frame.selectExpr(f"state AS {join_key}", "_number")
        terms = (
            Lookup(terms, [join_key], indexed_states.bytes)
            .join(state_ids)
            .drop(join_key)
            .withColumnRenamed("_number", join_key)
        )
    start = indexed_states.frame.selectExpr(
        "_number AS state", "0D AS value", "constant AS residual"
    )
    solution = _iterate_to_convergence(start, snapshot(terms).frame, tolerance)
    return indexed_states.frame.join(solution.toDF("_number", "value"), "_number").drop(
        "_number"
    )


def _iterate_to_convergence(
    start: DataFrame, terms: DataFrame, tolerance: float
) -> DataFrame:
    """Refine each state's ``value`` until its ``residual`` is within ``tolerance``."""
    vector, edges = _remove_self_loops(start, terms)
    fill_in_budget = _INITIAL_ELIMINATION_BUDGET
    eliminations = []
    while vector.metrics["worst"] > tolerance:
        previous_norm = vector.metrics["norm"]
        vector = _run_cycle(vector, edges)
        if vector.metrics["norm"] > _STALL_THRESHOLD * previous_norm:
            for _ in range(_ELIMINATIONS_PER_CYCLE):
                if vector.rows:
                    substitutions, reduced_system = _eliminate_states(
                        vector, edges, fill_in_budget, seed=len(eliminations)
                    )
                    eliminations.append(
                        (vector.frame.select("state", "value"), substitutions)
                    )
                    vector, edges = _remove_self_loops(*reduced_system)
            fill_in_budget *= 2

    values = vector.frame.selectExpr("state", "value + residual AS value")
    for previous_values, substitutions in reversed(eliminations):
        known_values = table_snapshot(values)
        joined = Lookup(substitutions, ["source"], known_values.bytes).join(
            known_values.frame.toDF("source", "value"), "left"
        )
        contributions = joined.selectExpr(
            "state", f"weight * if(source = {_CONSTANT_STATE}, 1, value) AS value"
        )
        values = (
            union_by_name(previous_values, known_values.frame, contributions)
            .groupBy("state")
            .agg(F.sum("value").alias("value"))
        )
    return values


def _snapshot_with_residuals(vector: DataFrame) -> Snapshot:
    max_residual = expr("coalesce(max(abs(residual) / greatest(abs(value), 1)), 0D)")
    return snapshot(
        vector, worst=max_residual, norm=expr("sqrt(sum(residual * residual))")
    )


def _remove_self_loops(
    vector: DataFrame, terms: DataFrame
) -> tuple[Snapshot, Snapshot]:
    """Divide each equation by its state's exit probability and set the self-loop weight to zero.

    Every state gets a zero-weight self-edge, which carries the state's own columns through a join.
    """
    self_loops = snapshot(
        terms.where("state = source").selectExpr("state", "1 - weight AS leaving")
    )
    scaled_vector = lookup(vector, self_loops, ["state"], "left").selectExpr(
        "state", "value", "residual / coalesce(leaving, 1) AS residual"
    )
    scaled_terms = lookup(
        terms.where("state <> source"), self_loops, ["state"], "left"
    ).selectExpr("state", "source", "weight / coalesce(leaving, 1) AS weight")
    self_edges = vector.selectExpr("state", "state AS source", "0D AS weight")
    return _snapshot_with_residuals(scaled_vector), snapshot(
        union_by_name(scaled_terms, self_edges)
    )


def _run_cycle(vector: Snapshot, edges: Snapshot) -> Snapshot:
    """Run one GMRES cycle: propagate the residual for several steps, then apply their optimal combination."""
    max_vector_bytes = vector.bytes + 8 * _STEPS_PER_CYCLE * vector.rows
    source_lookup = Lookup(edges, ["source"], max_vector_bytes)
    propagated = vector.frame.withColumnRenamed("residual", "r0")
    for step in range(_STEPS_PER_CYCLE):
        passthrough_cols = [
            expr(f"max(if(state = source, {name}, NULL)) AS {name}")
            for name in propagated.columns[1:]
        ]
        joined = source_lookup.join(propagated.withColumnRenamed("state", "source"))
        propagated = joined.groupBy("state").agg(
            *passthrough_cols, expr(f"sum(weight * r{step}) AS r{step + 1}")
        )

    gram_exprs = [
        "r0",
        *(f"(r{step} - r{step + 1})" for step in range(_STEPS_PER_CYCLE)),
    ]
    upper_indices = np.triu_indices(len(gram_exprs))
    inner_products = ", ".join(
        f"sum({gram_exprs[row]} * {gram_exprs[column]})"
        for row, column in zip(*upper_indices)
    )
    steps = snapshot(propagated, products=expr(f"array({inner_products})"))
    gram = np.zeros((len(gram_exprs), len(gram_exprs)))
    gram[upper_indices] = gram.T[upper_indices] = steps.metrics["products"]
    step_weights = _solve_step_weights(gram)
    value_delta = " + ".join(
        f"{weight!r}D * r{step}" for step, weight in enumerate(step_weights)
    )
    residual_delta = " + ".join(
        f"{weight!r}D * {difference}"
        for weight, difference in zip(step_weights, gram_exprs[1:])
    )
    return _snapshot_with_residuals(
        steps.frame.selectExpr(
            "state",
            f"value + ({value_delta}) AS value",
            f"r0 - ({residual_delta}) AS residual",
        )
    )


def _solve_step_weights(gram: np.ndarray) -> list[float]:
    """Return the step weights that minimise the residual, or all ones (plain iteration) if those would stall."""
    norms = np.sqrt(np.diag(gram)[1:])
    norms[norms == 0] = 1
    scaled_weights = np.linalg.lstsq(
        gram[1:, 1:] / np.outer(norms, norms), gram[1:, 0] / norms, rcond=1e-14
    )[0]
    weights = scaled_weights / norms
    squared_residual = gram[0, 0] - weights @ gram[1:, 0]
    return (
        weights.tolist()
        if squared_residual <= _STALL_THRESHOLD * gram[0, 0]
        else [1.0] * len(weights)
    )


def _eliminate_states(
    vector: Snapshot, edges: Snapshot, fill_in_budget: int, seed: int
) -> tuple[Snapshot, tuple[DataFrame, DataFrame]]:
    """Eliminate some states from the residual equations, returning their substitutions and the reduced system.

    States are hashed into blocks. Of two neighbours in different blocks, only the one with less fill-in may be
    eliminated. Eliminated states are therefore adjacent only within a block, so each block is solved independently.
    """
    ship_library(vector.frame.sparkSession)
    num_blocks = math.ceil(vector.rows / _BLOCK_STATES)

    def block_id_sql(state_col: str) -> str:
        return f"pmod(xxhash64({seed}, {state_col}), {num_blocks})"

    constants = vector.frame.selectExpr(
        "state", f"{_CONSTANT_STATE}L AS source", "residual AS weight"
    )
    terms = union_by_name(edges.frame.where("state <> source"), constants)
    cross_block_edges = edges.frame.where(
        f"{block_id_sql('state')} <> {block_id_sql('source')}"
    )
    endpoints = cross_block_edges.selectExpr(
        "stack(2, state, source, true, source, state, false) AS (state, other, outgoing)"
    )
    cost = expr(
        f"struct(count_if(outgoing) * count_if(NOT outgoing) AS terms, xxhash64(state, {seed}) AS lot)"
    )
    costs = table_snapshot(endpoints.groupBy("state").agg(cost.alias("cost")))
    neighbour_costs = Lookup(endpoints, ["other"], costs.bytes).join(
        costs.frame.toDF("other", "rival")
    )
    min_costs = (
        union_by_name(costs.frame, neighbour_costs)
        .groupBy("state")
        .agg(F.min("cost").alias("cost"), F.min("rival").alias("rival"))
    )
    retained = table_snapshot(
        min_costs.where(f"rival < cost OR cost.terms > {fill_in_budget}D").select(
            "state"
        )
    )

    retained_flags = retained.frame.selectExpr("state AS source", "true AS stays")
    eliminated_terms = Lookup(
        lookup(terms, retained, ["state"], "left_anti"), ["source"], retained.bytes
    ).join(retained_flags, "left")
    eliminated_terms = table_snapshot(
        eliminated_terms.withColumn(
            "inner", expr(f"stays IS NULL AND source <> {_CONSTANT_STATE}")
        )
    ).frame
    terms_by_block = (
        eliminated_terms.where(f"inner OR source = {_CONSTANT_STATE}")
        .withColumn("block", expr(block_id_sql("state")))
        .groupBy("block")
    )
    visits = table_snapshot(
        terms_by_block.applyInArrow(_solve_block, "state long, via long, visits double")
    )
    exit_terms = eliminated_terms.where("NOT inner").selectExpr(
        "state AS via", "source", "weight"
    )
    substitutions = table_snapshot(
        _sum_weights(
            lookup(exit_terms, visits, ["via"]).withColumn(
                "weight", expr("visits * weight")
            )
        )
    )

    retained_terms = lookup(terms, retained, ["state"], "left_semi")
    joined = Lookup(retained_terms, ["source"], substitutions.bytes).join(
        substitutions.frame.toDF("source", "next", "factor"), "left"
    )
    substituted_terms = joined.selectExpr(
        "state", "nvl(next, source) AS source", "weight * nvl(factor, 1) AS weight"
    )
    reduced_terms = table_snapshot(_sum_weights(substituted_terms)).frame
    start = reduced_terms.where(f"source = {_CONSTANT_STATE}").selectExpr(
        "state", "0D AS value", "weight AS residual"
    )
    return substitutions, (start, reduced_terms.where(f"source <> {_CONSTANT_STATE}"))


def _sum_weights(terms: DataFrame) -> DataFrame:
    return terms.groupBy("state", "source").agg(F.sum("weight").alias("weight"))


def _solve_block(terms: pa.Table) -> pa.Table:
    """Return the expected number of visits from each ``state`` to each ``via`` state before leaving the block."""
    states = np.unique(terms["state"])
    inner_terms = terms.filter(terms["inner"])
    transitions = np.zeros((len(states), len(states)))
    transitions[
        states.searchsorted(inner_terms["state"]),
        states.searchsorted(inner_terms["source"]),
    ] = inner_terms["weight"]
    visits = fundamental_matrix(transitions)
    rows, columns = np.nonzero(visits)
    return pa.table(
        {"state": states[rows], "via": states[columns], "visits": visits[rows, columns]}
    )
