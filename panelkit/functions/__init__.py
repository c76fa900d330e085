"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from panelkit.functions.exact import (
    band,
    exact_mean,
    rounded,
    rounded_mean,
    signed_gain,
    threshold_count,
    weighted_sum,
)

__all__ = [
    "band",
    "exact_mean",
    "rounded",
    "rounded_mean",
    "signed_gain",
    "threshold_count",
    "weighted_sum",
]
