"""Two-proportion test and power arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided critical value at 95% confidence and the normal quantile for 80% power.
Z_95 = 1.96
Z_POWER_80 = 0.8416


def arm_standard_error(p: Column, n: Column) -> Column:
    """sqrt(p(1-p)/n); NULL when the arm is missing or empty."""
    return F.sqrt(F.try_divide(p * (F.lit(1.0) - p), n.cast("double")))


def two_proportion_columns(pa: Column, na: Column, pb: Column, nb: Column, z: float = Z_95):
    """Lift, unpooled standard error, z-score, interval, significance and winner.

    Returns a dict of named columns.  The error is the root of the summed arm variances.
    A zero error gives a NULL z-score, which is never significant.  The winner is the arm
    with the higher rate whatever the significance, else 'Tie'.
    """
    lift = pb - pa
    var_a = F.try_divide(pa * (F.lit(1.0) - pa), na.cast("double"))
    var_b = F.try_divide(pb * (F.lit(1.0) - pb), nb.cast("double"))
    error = F.sqrt(var_a + var_b)
    z_score = F.when(error > 0, lift / error)
    return {
        "absolute_lift": lift,
        "relative_lift_pct": F.when(pa > 0, F.lit(100.0) * lift / pa),
        "pooled_standard_error": error,
        "z_score": z_score,
        "ci_lower": lift - F.lit(z) * error,
        "ci_upper": lift + F.lit(z) * error,
        "is_statistically_significant": F.coalesce(F.abs(z_score) > F.lit(z), F.lit(False)),
        "winner": F.when(pb > pa, F.lit("B")).when(pa > pb, F.lit("A")).otherwise(F.lit("Tie")),
    }
