"""DuckDB reference queries for the jobs in ``appraisals``."""

_VALID_APPRAISALS = (
    "SELECT * FROM appraisals WHERE NOT isnan(medv) AND NOT isnan(estimate)"
)
_GRAIN = "if(grouping(appraiser) = 1, 'total', 'appraiser') AS grain"

RESIDUALS = f"""
SELECT appraisal_id, medv, estimate, avg(medv) OVER () AS y_avg, medv - estimate AS res, res ** 2 AS sq_res,
       (medv - y_avg) ** 2 AS sq_tot
FROM ({_VALID_APPRAISALS})
"""

REGRESSION_METRICS = f"""
SELECT {_GRAIN}, appraiser, count(*) AS n_rows, avg((medv - estimate) ** 2) AS mse, avg(abs(medv - estimate)) AS mae,
       if(count(DISTINCT medv) > 1, 1 - mse / var_pop(medv), NULL) AS r_squared,
       count(*) FILTER (medv = 0) AS n_zero_actual, avg(abs((medv - estimate) / nullif(medv, 0))) AS mape
FROM ({_VALID_APPRAISALS})
GROUP BY ROLLUP (appraiser)
"""

CLASSIFICATION_METRICS = f"""
SELECT {_GRAIN}, appraiser,
       count(*) FILTER (medv > 20 AND verdict = 'Yes') AS tp, count(*) FILTER (medv <= 20 AND verdict = 'No') AS tn,
       count(*) FILTER (medv <= 20 AND verdict = 'Yes') AS fp, count(*) FILTER (medv > 20 AND verdict = 'No') AS fn,
       tp + fn AS positive, tn + fp AS negative, count(*) AS total, tp / nullif(tp + fp, 0) AS precision_yes,
       tp / nullif(positive, 0) AS recall_yes, (tp + tn) / nullif(total, 0) AS accuracy
FROM appraisals
WHERE NOT isnan(medv) AND verdict IN ('Yes', 'No')
GROUP BY ROLLUP (appraiser)
"""

KS_STATISTIC = f"""
WITH scores AS (
    SELECT estimate, count(*) FILTER (medv > 20) AS high, count(*) - high AS low FROM ({_VALID_APPRAISALS}) GROUP BY estimate
), gaps AS (
    SELECT *, abs(sum(high) OVER so_far * sum(low) OVER () - sum(low) OVER so_far * sum(high) OVER ()) AS gap
    FROM scores
    WINDOW so_far AS (ORDER BY estimate)
)
SELECT coalesce(sum(high), 0)::BIGINT AS n_yes, coalesce(sum(low), 0)::BIGINT AS n_no,
       max(gap) / nullif(n_yes * n_no, 0) AS ks,
       if(ks IS NULL, NULL, first(estimate ORDER BY gap DESC, estimate)) AS at_score
FROM gaps
"""

# Compute AUC from the Mann-Whitney U statistic, assigning tied scores their average rank.
ROC_AUC = f"""
SELECT count(*) FILTER (medv > 20) AS n_yes, count(*) FILTER (medv <= 20) AS n_no,
       (sum(mean_rank) FILTER (medv > 20) - n_yes * (n_yes + 1) / 2) / nullif(n_yes * n_no, 0) AS auc,
       2 * auc - 1 AS gini
FROM (SELECT medv, (rank() OVER (ORDER BY estimate) + count(*) OVER (ORDER BY estimate)) / 2 AS mean_rank
      FROM ({_VALID_APPRAISALS}))
"""

DECILE_GAINS = f"""
WITH banded AS (
    SELECT *, (10 * (rank() OVER (ORDER BY estimate DESC) - 1) // count(*) OVER () + 1)::INT AS band FROM ({_VALID_APPRAISALS})
)
SELECT band, min(estimate) AS min_score, max(estimate) AS max_score, count(*) AS n_rows,
       count(*) FILTER (medv > 20) AS n_yes,
       sum(n_yes) OVER (ORDER BY band) / nullif(sum(n_yes) OVER (), 0) AS yes_captured,
       sum(n_rows - n_yes) OVER (ORDER BY band) / nullif(sum(n_rows - n_yes) OVER (), 0) AS no_captured,
       n_yes / n_rows / nullif(sum(n_yes) OVER () / sum(n_rows) OVER (), 0) AS lift
FROM banded
GROUP BY band
"""
