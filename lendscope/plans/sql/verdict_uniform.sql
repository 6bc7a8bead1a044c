-- Strategy A: approve above 700, decline below 400, manual review between.
WITH s AS (SELECT SK_ID_CURR, arg_max_null(CASE WHEN isnan(probability) THEN NULL ELSE probability END, scored_at) AS p
           FROM score_snapshots WHERE model_version = 'v0.3.0' GROUP BY SK_ID_CURR),
b AS (SELECT a.SK_ID_CURR, CAST(floor((1.0 - s.p) * 1000) AS INTEGER) AS credit_score
      FROM (SELECT DISTINCT SK_ID_CURR FROM application) a JOIN s USING (SK_ID_CURR) WHERE s.p IS NOT NULL)
SELECT SK_ID_CURR, credit_score,
  CASE WHEN credit_score > 700 THEN 'APPROVE' WHEN credit_score >= 400 THEN 'MANUAL REVIEW' ELSE 'DECLINE' END AS verdict,
  CASE WHEN credit_score > 700 THEN 'LOW' WHEN credit_score >= 400 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level,
  'N/A' AS risk_segment, 'A' AS strategy_used
FROM b
