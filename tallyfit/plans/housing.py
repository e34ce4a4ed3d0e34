"""Column groups, model formulas and the high-value label shared by the housing jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyfit.functions.numbers import yes_if_above

PREDICTORS = (
    "crim",
    "zn",
    "indus",
    "chas",
    "nox",
    "rm",
    "age",
    "dis",
    "rad",
    "tax",
    "ptratio",
    "lstat",
)
MEASURES = (*PREDICTORS, "medv")
ATTRIBUTES = (*MEASURES, "var_level")

VALUE_FORMULA = "medv ~ . - tract_id"
NUMERIC_VALUE_FORMULA = "medv ~ . - tract_id - var_level"
CLASS_FORMULA = "y ~ . - tract_id"

# Median home values above this threshold (in thousands) are labeled high.
HIGH_VALUE_THRESHOLD = 20
# Number of bins in the standard histograms.
N_BINS = 5


def with_value_class(tracts: DataFrame) -> DataFrame:
    """Add the Yes/No high-value label ``y``, and drop ``medv`` to prevent target leakage."""
    return tracts.withColumn("y", yes_if_above(col("medv"), HIGH_VALUE_THRESHOLD)).drop(
        "medv"
    )
