-- Risk segment cut at the portfolio's interpolated 0.33 and 0.66 quantiles of p.
WITH s AS (SELECT SK_ID_CURR, arg_max_null(CASE WHEN isnan(probability) THEN NULL ELSE probability END, scored_at) AS p
           FROM score_snapshots WHERE model_version = 'v0.3.0' GROUP BY SK_ID_CURR),
b AS (SELECT a.SK_ID_CURR, s.p FROM (SELECT DISTINCT SK_ID_CURR FROM application) a JOIN s USING (SK_ID_CURR)
      WHERE s.p IS NOT NULL),
q AS (SELECT quantile_cont(p, 0.33) AS q1, quantile_cont(p, 0.66) AS q2 FROM b)
SELECT SK_ID_CURR, p, q1, q2,
       CASE WHEN p <= q1 THEN 'low_risk' WHEN p <= q2 THEN 'medium_risk' ELSE 'high_risk' END AS risk_segment
FROM b, q
