"""Estimate separate seller and destination effects on delivery time.

An order's delivery time is modelled as ``mean + seller effect + destination effect``, fitted by ridge
regression. There is one coefficient per seller and per postal prefix, too many for a vector on one machine, so
the coefficients are kept in DataFrames.

Given the destination effects, each seller's effect has a closed form. Substituting it leaves a positive
definite system in the destinations alone, which preconditioned conjugate gradients solve in about ten
passes over the seller-destination pairs. Alternating least squares can need hundreds, because it converges
slowly along the direction that raises all seller effects and lowers all destination effects.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duewatch.functions.expressions import alias_columns
from duewatch.operators.joins import join_summary
from duewatch.orders.labels import delivery_days
from duewatch.sources.files import StoredPath
from duewatch.sources.scratch import materialize_with_totals, store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EffectsFit:
    """Fitted effects, one row per seller and per destination, with the iteration count and convergence status."""

    members: DataFrame
    iterations: int
    converged: bool

    def publish(self, output_dir: str) -> DataFrame:
        """Write and return the ``effects`` table, and write the solver status to ``effects_fit.json``."""
        stored_effects = store(self.members, f"{output_dir}/effects")
        solver_status = {"iterations": self.iterations, "converged": self.converged}
        StoredPath(
            stored_effects.sparkSession, f"{output_dir}/effects_fit.json"
        ).write_json(solver_status)
        return stored_effects


def _seller_effect_sql(excess_days: str, penalty: float) -> str:
    """Return the SQL aggregate for the ridge estimate of a seller's effect, given its pairs' ``excess_days``."""
    return f"sum({excess_days}) / (sum(orders) + {penalty}D)"


def _with_seller_contribution(
    pairs: DataFrame, pair_excess: DataFrame, penalty: float
) -> DataFrame:
    """Fit seller effects to ``pair_excess`` and add the days they explain for each pair as ``taken``."""
    sellers = pair_excess.groupBy("seller_id").agg(
        *alias_columns(seller_effect=_seller_effect_sql("excess", penalty))
    )
    return join_summary(pairs, sellers, ["seller_id"]).selectExpr(
        "*", "orders * seller_effect AS taken"
    )


def _init_solver_state(pairs: DataFrame, penalty: float) -> DataFrame:
    """Build the initial solver state: one row per destination, with all effects set to zero."""
    return (
        _with_seller_contribution(pairs, pairs, penalty)
        .groupBy("prefix")
        .agg(
            *alias_columns(
                weight=f"sum(orders) + {penalty}D", residual="sum(excess - taken)"
            )
        )
        .selectExpr(
            "prefix",
            "weight",
            "0D AS effect",
            "residual",
            "residual / weight AS direction",
        )
    )


def _with_matvec_product(
    state: DataFrame, pairs: DataFrame, penalty: float
) -> DataFrame:
    """Add ``response``, the system matrix times the search ``direction``: each residual's decrease per unit step."""
    deltas = pairs.join(state, "prefix").selectExpr(
        "seller_id", "orders", "orders * direction AS excess"
    )
    explained = (
        _with_seller_contribution(pairs, deltas, penalty)
        .groupBy("prefix")
        .agg(*alias_columns(taken="sum(taken)"))
    )
    return state.join(explained, "prefix").selectExpr(
        *state.columns, "weight * direction - taken AS response"
    )


def _solve_destinations(
    pairs: DataFrame, penalty: float, tolerance_days: float, max_iterations: int
) -> tuple[DataFrame, int, bool]:
    """Solve for the destination effects with preconditioned conjugate gradients.

    Each iteration materializes one table and computes all its inner products from it.
    """
    state, totals = materialize_with_totals(
        _init_solver_state(pairs, penalty),
        "effects",
        error="sum(residual * residual / weight)",
    )
    error, iterations = totals["error"] or 0.0, 0
    while math.sqrt(error) > tolerance_days and iterations < max_iterations:
        matvec_state, totals = materialize_with_totals(
            _with_matvec_product(state, pairs, penalty),
            "effects",
            error="sum(residual * residual / weight)",
            curvature="sum(direction * response)",
            overlap="sum(residual * response / weight)",
            response="sum(response * response / weight)",
        )
        if math.sqrt(totals["error"]) <= tolerance_days:
            # The previous step converged, but its error estimate lacked the precision to show it.
            return matvec_state.select("prefix", "effect"), iterations, True
        step_size = totals["error"] / totals["curvature"]
        error = max(
            totals["error"]
            - 2 * step_size * totals["overlap"]
            + step_size**2 * totals["response"],
            0.0,
        )
        residual_sql = f"residual - {step_size}D * response"
        state = matvec_state.selectExpr(
            "prefix",
            "weight",
            f"effect + {step_size}D * direction AS effect",
            f"{residual_sql} AS residual",
            f"({residual_sql}) / weight + {error / totals['error']}D * direction AS direction",
        )
        iterations += 1
    return (
        state.select("prefix", "effect"),
        iterations,
        math.sqrt(error) <= tolerance_days,
    )


def fit_effects(
    master: DataFrame,
    penalty: float = 10.0,
    tolerance_days: float = 1e-7,
    max_iterations: int = 200,
) -> EffectsFit:
    """Fit the model and compute ``mean_days`` and ``adjusted_days`` for each seller and destination prefix.

    ``adjusted_days`` is the expected delivery time of a seller with an average destination, or vice versa.
    ``penalty`` shrinks estimates based on few orders towards the overall mean, as if each had that many
    additional average orders.
    """
    pair_totals = (
        master.select(
            "seller_id",
            *alias_columns(prefix="customer_zip_code_prefix", days=delivery_days()),
        )
        .dropna()
        .groupBy("seller_id", "prefix")
        .agg(*alias_columns(orders="count(*)", days="sum(days)"))
    )
    pair_totals, totals = materialize_with_totals(
        pair_totals, "pairs", mean="sum(days) / sum(orders)"
    )
    mean = f"{totals['mean'] or 0.0}D"
    pairs = pair_totals.selectExpr("*", f"days - orders * {mean} AS excess")

    destinations, iterations, converged = _solve_destinations(
        pairs, penalty, tolerance_days, max_iterations
    )
    log_level = logging.INFO if converged else logging.WARNING
    log.log(
        log_level,
        "Seller and destination effects: %d iterations, converged: %s",
        iterations,
        converged,
    )

    def summarize(kind: str, key: str, effect: str) -> DataFrame:
        grouped = pairs.join(destinations, "prefix").groupBy(
            *alias_columns(kind=f"'{kind}'", member=f"string({key})")
        )
        return grouped.agg(
            *alias_columns(
                orders="sum(orders)",
                mean_days="sum(days) / sum(orders)",
                adjusted_days=f"{mean} + {effect}",
            )
        )

    sellers = summarize(
        "seller", "seller_id", _seller_effect_sql("excess - orders * effect", penalty)
    )
    return EffectsFit(
        sellers.unionByName(summarize("destination", "prefix", "max(effect)")),
        iterations,
        converged,
    )
