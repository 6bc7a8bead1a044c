-- Strategy B: approve and decline limits per fixed risk segment.
WITH s AS (SELECT SK_ID_CURR, arg_max_null(CASE WHEN isnan(probability) THEN NULL ELSE probability END, scored_at) AS p
           FROM score_snapshots WHERE model_version = 'v0.3.0' GROUP BY SK_ID_CURR),
a AS (SELECT DISTINCT SK_ID_CURR FROM application),
b AS (SELECT a.SK_ID_CURR, CAST(floor((1.0 - s.p) * 1000) AS INTEGER) AS credit_score,
             CASE WHEN s.p <= 0.05 THEN 'low_risk' WHEN s.p <= 0.15 THEN 'medium_risk' ELSE 'high_risk' END AS risk_segment
      FROM a JOIN s USING (SK_ID_CURR) WHERE s.p IS NOT NULL),
l AS (SELECT *, CASE risk_segment WHEN 'low_risk' THEN 650 WHEN 'medium_risk' THEN 700 ELSE 750 END AS ap,
                CASE risk_segment WHEN 'low_risk' THEN 350 WHEN 'medium_risk' THEN 400 ELSE 450 END AS de FROM b)
SELECT SK_ID_CURR, credit_score,
  CASE WHEN credit_score > ap THEN 'APPROVE' WHEN credit_score >= de THEN 'MANUAL REVIEW' ELSE 'DECLINE' END AS verdict,
  CASE WHEN credit_score > ap THEN 'LOW' WHEN credit_score >= de THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level,
  risk_segment, 'B' AS strategy_used
FROM l
