"""Chi-squared distribution functions for integer degrees of freedom."""

import math


def survival_function(statistic: float, dof: int) -> float:
    """Return P(X > ``statistic``), using the finite series for the incomplete gamma function."""
    if statistic <= 0:
        return 1.0
    half, is_odd = statistic / 2, dof % 2
    powers = (index + is_odd / 2 for index in range(dof // 2))
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(series + is_odd * math.erfc(math.sqrt(half)), 1.0)


def critical_value(alpha: float, dof: int) -> float:
    """Find the value with upper-tail probability ``alpha`` by bisection."""
    low, high = 0.0, float(dof)
    while survival_function(high, dof) > alpha:
        low, high = high, 2 * high
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if survival_function(middle, dof) > alpha else (low, middle)
        )
    return high
