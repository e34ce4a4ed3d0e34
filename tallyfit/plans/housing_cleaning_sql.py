"""DuckDB reference queries for the jobs in ``housing_cleaning``."""

from collections.abc import Callable, Sequence

from tallyfit.plans.housing import MEASURES, PREDICTORS

IS_TRAINING_ROW = "('0x' || md5('123:' || tract_id)[1:8])::BIGINT < 0.7 * 2 ** 32"


def _nan_to_null_sql(name: str) -> str:
    return f"if(isnan({name}), NULL, {name})"


def _select_list_sql(columns: Sequence[str], build_expr: Callable[[str], str]) -> str:
    return ", ".join(f"{build_expr(name)} AS {name}" for name in columns)


def _mode_level_sql(table: str) -> str:
    return f"(SELECT var_level FROM {table} WHERE var_level IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def masked(table: str, train_table: str, columns: Sequence[str]) -> str:
    """Build a query that replaces outliers in ``table`` with null, using IQR bounds from ``train_table``."""

    def mask_column(name: str) -> str:
        q1, q3 = (
            f"(SELECT quantile_cont({_nan_to_null_sql(name)}::DOUBLE, {p}) FROM {train_table})"
            for p in (0.25, 0.75)
        )
        return f"if({name} NOT BETWEEN 2 * {q1} - {q3} - 1e-9 AND 2 * {q3} - {q1} + 1e-9, NULL, {name})"

    return f"SELECT * REPLACE ({_select_list_sql(columns, mask_column)}) FROM {table}"


def impute_median_mode_sql(table: str, train_table: str, columns: Sequence[str]) -> str:
    """Build a query that imputes ``table`` with the lower medians and ``var_level`` mode from ``train_table``."""

    def impute_column(name: str) -> str:
        return f"coalesce({_nan_to_null_sql(name)}, (SELECT quantile_disc({_nan_to_null_sql(name)}, 0.5) FROM {train_table}), {name})"

    level_expr = f"coalesce(var_level, {_mode_level_sql(train_table)}) AS var_level"
    return f"SELECT * REPLACE ({_select_list_sql(columns, impute_column)}, {level_expr}) FROM {table}"


_WITHOUT_NAN = (
    f"SELECT * REPLACE ({_select_list_sql(MEASURES, _nan_to_null_sql)}) FROM housing"
)
_N_VALUES = " + ".join(
    f"({expr} IS NOT NULL)::INT"
    for expr in (*map(_nan_to_null_sql, MEASURES), "var_level")
)

MASK_OUTLIERS = (
    f"WITH tracts AS ({_WITHOUT_NAN}) {masked('tracts', 'tracts', MEASURES)}"
)

MISSING_ROW_POLICIES = (
    f"WITH raw AS (FROM housing), masked AS MATERIALIZED ({MASK_OUTLIERS})"
    + " UNION ALL ".join(
        f"""
    SELECT '{stage}' AS stage, '{policy}' AS policy, count(*) FILTER ({_N_VALUES} >= {min_non_null}) AS n_kept,
           count(*) - n_kept AS n_dropped
    FROM {stage}
    """
        for stage in ("raw", "masked")
        for policy, min_non_null in (
            ("drop_all_missing", 1),
            ("min_two_values", 2),
            ("drop_any_missing", 14),
        )
    )
)

DROP_INCOMPLETE_ROWS = f"SELECT * FROM housing WHERE {_N_VALUES} = 14"

DROP_SPARSE_ROWS = f"SELECT * FROM housing WHERE {_N_VALUES} >= 2"

FILL_CONSTANTS = f"""
SELECT tract_id, {_select_list_sql(MEASURES, lambda name: f"coalesce({_nan_to_null_sql(name)}, 0)")},
       coalesce(var_level, 'Unknown') AS var_level
FROM housing
"""

IMPUTE_MEAN_MODE = f"""
SELECT tract_id, {_select_list_sql(MEASURES, lambda name: f"coalesce({name}, avg({name}) OVER ())")},
       coalesce(var_level, {_mode_level_sql("housing")}) AS var_level
FROM ({_WITHOUT_NAN})
"""

CLEAN_TEST_FROM_TRAIN = f"""
WITH train AS MATERIALIZED (SELECT * FROM housing WHERE {IS_TRAINING_ROW}),
     test AS (SELECT * FROM housing WHERE NOT {IS_TRAINING_ROW}),
     masked_train AS MATERIALIZED ({masked("train", "train", PREDICTORS)}),
     masked_test AS ({masked("test", "train", PREDICTORS)})
{impute_median_mode_sql("masked_test", "masked_train", PREDICTORS)}
"""

TRAIN_TEST_SPLIT = f"SELECT tract_id, if({IS_TRAINING_ROW}, 'train', 'test') AS split_name FROM housing"

BINARIZE_TARGET = "SELECT * EXCLUDE (medv), if(medv > 20 AND NOT isnan(medv), 'Yes', 'No') AS y FROM housing"
