-- Serving-path decisions: MD5 parity routing, then strategy A or tiered strategy B.
WITH s AS (SELECT SK_ID_CURR, arg_max_null(CASE WHEN isnan(probability) THEN NULL ELSE probability END, scored_at) AS p
           FROM score_snapshots WHERE model_version = 'v0.3.0' GROUP BY SK_ID_CURR),
b AS (SELECT a.SK_ID_CURR, s.p, CAST(floor((1.0 - s.p) * 1000) AS INTEGER) AS credit_score,
        CASE WHEN CAST(('0x' || substr(md5(CAST(a.SK_ID_CURR AS VARCHAR)), 25, 8)) AS BIGINT) % 2 = 0 THEN 'B' ELSE 'A' END AS strategy_used,
        CASE WHEN s.p <= 0.05 THEN 'low_risk' WHEN s.p <= 0.15 THEN 'medium_risk' ELSE 'high_risk' END AS seg
      FROM (SELECT DISTINCT SK_ID_CURR FROM application) a JOIN s USING (SK_ID_CURR) WHERE s.p IS NOT NULL),
l AS (SELECT *, CASE WHEN strategy_used = 'A' THEN 700 WHEN seg = 'low_risk' THEN 650 WHEN seg = 'medium_risk' THEN 700 ELSE 750 END AS ap,
               CASE WHEN strategy_used = 'A' THEN 400 WHEN seg = 'low_risk' THEN 350 WHEN seg = 'medium_risk' THEN 400 ELSE 450 END AS de FROM b)
SELECT SK_ID_CURR, p AS probability_of_default, credit_score, strategy_used,
  CASE WHEN strategy_used = 'B' THEN seg ELSE 'N/A' END AS risk_segment,
  CASE WHEN credit_score > ap THEN 'APPROVE' WHEN credit_score >= de THEN 'MANUAL REVIEW' ELSE 'DECLINE' END AS verdict,
  CASE WHEN credit_score > ap THEN 'LOW' WHEN credit_score >= de THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level
FROM l
