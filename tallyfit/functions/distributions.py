"""Tail probabilities, computed with the special functions of the Commons Math library that ships with Spark."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, log1p, reflect, try_divide, when

# Above this ratio of degrees of freedom, the gamma form of the F tail is more accurate than the beta form.
_DOF_RATIO_THRESHOLD = 1e7


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def f_p_value(statistic: Column, dof_between: Column, dof_within: Column) -> Column:
    """Return the upper-tail probability of the F distribution, for any degrees of freedom.

    When ``dof_within`` is far larger than ``dof_between``, the beta function loses precision as its argument nears 1.
    Bartlett's chi-square approximation is used instead, since its error decreases with the square of that ratio.
    """
    odds = try_divide(dof_between * statistic, dof_within)
    beta_p_value = _call_special_function(
        "Beta", "regularizedBeta", 1 / (1 + odds), dof_within / 2, dof_between / 2
    )
    gamma_p_value = chi_square_p_value(
        (dof_within + dof_between / 2 - 1) * log1p(odds), dof_between
    )
    return when(
        dof_within > _DOF_RATIO_THRESHOLD * dof_between, gamma_p_value
    ).otherwise(beta_p_value)


def t_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-tailed p-value of Student's t distribution."""
    return f_p_value(statistic * statistic, lit(1.0), dof)


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *double_args
    )
    return when(sum(double_args).isNotNull(), result.cast("double"))
