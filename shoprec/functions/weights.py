"""Action weights: how strongly a logged action signals preference."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight per action name (exact, case-sensitive match); any other action,
# including '' and NULL, gets DEFAULT_WEIGHT.
ACTION_WEIGHTS = {"Buy": 1.0, "AddtoCart": 0.8, "ItemSearch": 0.6}
DEFAULT_WEIGHT = 0.2


def action_weight(action: Column, weights: dict | None = None,
                  default: float = DEFAULT_WEIGHT) -> Column:
    """Weight of an action as a double."""
    weights = ACTION_WEIGHTS if weights is None else weights
    expr = None
    for name, w in weights.items():
        cond = action == F.lit(name)
        expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
    return F.lit(float(default)) if expr is None else expr.otherwise(F.lit(float(default)))


def weight_scale(weights: dict | None = None, default: float = DEFAULT_WEIGHT) -> int:
    """Smallest power of ten that makes every weight an integer."""
    weights = ACTION_WEIGHTS if weights is None else weights
    places = 0
    for w in list(weights.values()) + [default]:
        exponent = Decimal(str(w)).normalize().as_tuple().exponent
        places = max(places, -exponent if isinstance(exponent, int) else 0)
    return 10 ** places


def scaled_action_weight(action: Column, weights: dict | None = None,
                         default: float = DEFAULT_WEIGHT) -> tuple[Column, int]:
    """Integer weight times a scale, and the scale.

    Summing ``rating * scaled weight`` as integers gives an exact total that
    does not depend on summation order; dividing by the scale at the end
    yields the weighted rating.
    """
    weights = ACTION_WEIGHTS if weights is None else weights
    scale = weight_scale(weights, default)
    expr = None
    for name, w in weights.items():
        value = F.lit(int(round(Decimal(str(w)) * scale)))
        cond = action == F.lit(name)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    fallback = F.lit(int(round(Decimal(str(default)) * scale)))
    return (fallback if expr is None else expr.otherwise(fallback)), scale
