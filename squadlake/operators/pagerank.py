"""PageRank, run to convergence.

Dangling nodes (those without outgoing edges) distribute their rank uniformly, just as damping does,
so they only scale the result. The ranks are thus the normalised solution of ``x = 1 + A x``, where
``A`` is the damped transition matrix. The job tracks an estimate of ``x`` and the residual still to
be propagated. The maximum residual bounds every node's relative error, which gives a reliable
stopping criterion.

Plain iteration adds each residual to the estimate once. Weighting the residuals of several
iterations to minimise the remaining residual (reduced rank extrapolation) saves more than half of
the iterations. Extrapolation is applied only while the residual stays within the bound that plain
iteration guarantees, so the job always converges.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from squadlake.operators.lookup import join_lookup
from squadlake.operators.skew import HotKeys, detect_hot_keys
from squadlake.workspace import materialize_with_size, pin, pin_as_table

_ITERATIONS_PER_CYCLE = 6
# The residual at the start of a cycle and after each iteration, and its decrease per iteration.
_RESIDUALS = [f"r{i}" for i in range(_ITERATIONS_PER_CYCLE + 1)]
_RESIDUAL_DELTAS = [f"(r{i} - r{i + 1})" for i in range(_ITERATIONS_PER_CYCLE)]


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank for ``nodes`` (node) and ``edges`` (source, target, weight).

    Returns node and rank. The ranks sum to 1.
    """
    if not 0 <= damping < 1:
        raise ValueError("Damping must be at least 0 and below 1")
    sized_links = materialize_with_size(
        _links(nodes, edges, damping), keep=pin_as_table
    )
    # Use a sort-merge join even for small link tables, as a broadcast would be rebuilt every cycle.
    links = sized_links.rows.hint("merge")
    hot_keys = detect_hot_keys(sized_links.rows, ["node"], sized_links.n_rows)

    state = nodes.selectExpr("node", "0D AS estimate", "1D AS r0")
    # Upper bound on the residual's L1 norm under plain iteration.
    residual_bound = float(sized_links.n_rows)
    is_converged = False
    while not is_converged:
        cycle_state, metrics = _run_cycle(state, links, hot_keys)
        residual_bound *= damping**_ITERATIONS_PER_CYCLE
        is_converged = metrics["largest"] <= tolerance
        should_extrapolate = not is_converged and metrics["summed"] <= residual_bound
        coefficients = (
            _least_squares(metrics["products"])
            if should_extrapolate
            else np.zeros(_ITERATIONS_PER_CYCLE)
        )
        state = cycle_state.selectExpr(
            "node",
            f"estimate + {_weighted_sum(1 + coefficients, _RESIDUALS[:-1])} AS estimate",
            f"{_RESIDUALS[-1]} - {_weighted_sum(coefficients, _RESIDUAL_DELTAS)} AS r0",
        )
    total = state.agg(F.sum("estimate")).scalar()
    return state.select("node", (F.col("estimate") / total).alias("rank"))


def _links(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return edges with damped transition weights, plus a self-loop per node to carry its state."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    share = damping * F.col("weight") / F.col("total")
    transitions = join_lookup(edges, out_weights, ["source"]).select(
        "source", "target", share, F.lit(False)
    )
    self_loops = nodes.select("node", "node", F.lit(0.0), F.lit(True))
    return transitions.union(self_loops).toDF("node", "target", "share", "is_own")


def _run_cycle(
    state: DataFrame, links: DataFrame, hot_keys: HotKeys | None
) -> tuple[DataFrame, dict]:
    """Run one cycle of iterations and return the state with all residuals, and observed metrics.

    The metrics are the final residual's max and L1 norms and the dot products for `_least_squares`.
    """
    for iteration in range(_ITERATIONS_PER_CYCLE):
        state = _propagate_residual(state, links, iteration, hot_keys)
    observation = Observation()
    final_residual = _RESIDUALS[-1]
    pairs = combinations_with_replacement([*_RESIDUAL_DELTAS, final_residual], 2)
    observed = state.observe(
        observation,
        F.zeroifnull(F.max(F.abs(final_residual))).alias("largest"),
        F.sum(F.abs(final_residual)).alias("summed"),
        F.array(*(F.expr(f"sum({left} * {right})") for left, right in pairs)).alias(
            "products"
        ),
    )
    return pin(observed), observation.get


def _propagate_residual(
    state: DataFrame, links: DataFrame, iteration: int, hot_keys: HotKeys | None
) -> DataFrame:
    """Propagate the residual ``r{iteration}`` along the links to compute the next residual."""
    state_cols = ["estimate", *_RESIDUALS[: iteration + 1]]
    state_aggs = [
        F.expr(f"max(IF(is_own, {name}, NULL)) AS {name}") for name in state_cols
    ]
    join_keys = ["node"]
    if hot_keys:
        # Salt the links of hot nodes and replicate their state for each salt value.
        n_salts = F.when(hot_keys.matches, hot_keys.n_slices).otherwise(1)
        links = links.withColumn("lane", F.pmod(F.hash("target"), n_salts))
        state = state.withColumn("lane", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        join_keys.append("lane")
    contributions = state.join(links, join_keys).groupBy(F.expr("target AS node"))
    return contributions.agg(
        *state_aggs, F.expr(f"sum(share * r{iteration}) AS r{iteration + 1}")
    )


def _least_squares(dot_products: Sequence[float]) -> np.ndarray:
    """Solve for the coefficients of the residual deltas that best approximate the final residual."""
    products = np.zeros((len(_RESIDUALS), len(_RESIDUALS)))
    upper = np.triu_indices_from(products)
    products[upper] = products.T[upper] = dot_products
    gram = products[:-1, :-1]
    target = products[:-1, -1]
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), target / scale, rcond=1e-12)[0]
        / scale
    )


def _weighted_sum(weights: np.ndarray, terms: Sequence[str]) -> str:
    return f"({' + '.join(f'{weight:.17e} * {term}' for weight, term in zip(weights, terms))})"
