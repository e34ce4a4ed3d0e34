"""DuckDB reference query for ``formula_features``, the only ``housing_models`` job that needs no linear algebra."""

from tallyfit.plans import housing_cleaning_sql
from tallyfit.plans.housing import PREDICTORS

FORMULA_FEATURES = f"""
WITH complete AS ({housing_cleaning_sql.DROP_INCOMPLETE_ROWS}),
     sizes AS (SELECT var_level, count(*) AS n FROM complete GROUP BY var_level)
SELECT tract_id, medv AS label,
       [{", ".join(PREDICTORS)}] || [(level = var_level)::DOUBLE FOR level IN levels[:-2]] AS features
FROM (SELECT *, (SELECT list(var_level ORDER BY n DESC, var_level) FROM sizes) AS levels FROM complete)
"""
