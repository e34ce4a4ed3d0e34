"""DuckDB reference query for the preparation step of ``housing_study``."""

from tallyfit.plans import deliveries_sql
from tallyfit.plans.housing import MEASURES
from tallyfit.plans.housing_cleaning_sql import (
    IS_TRAINING_ROW,
    masked,
    impute_median_mode_sql,
)

HOUSING_PREPARE = f"""
WITH tracts AS MATERIALIZED ({deliveries_sql.HOUSING_CSV_LOAD}),
     ordinary AS MATERIALIZED ({masked("tracts", "tracts", MEASURES)})
SELECT * REPLACE (chas::TEXT AS chas),
       ptratio ** 2 AS ptratio_sq,
       ln(if(ptratio > 0, ptratio, NULL)) AS ptratio_log,
       exp(sqrt(if(ptratio >= 0, ptratio, NULL))) AS ptratio_exp,
       if({IS_TRAINING_ROW}, 'train', 'test') AS split_name
FROM ({impute_median_mode_sql("ordinary", "ordinary", MEASURES)})
"""
