-- Verdicts and profits of both strategies on the labelled portfolio (tercile segments).
WITH s AS (SELECT SK_ID_CURR, arg_max_null(CASE WHEN isnan(probability) THEN NULL ELSE probability END, scored_at) AS p
           FROM score_snapshots WHERE model_version = 'v0.3.0' GROUP BY SK_ID_CURR),
b AS (SELECT a.SK_ID_CURR, a.TARGET, s.p FROM (SELECT DISTINCT SK_ID_CURR, TARGET FROM application) a
      JOIN s USING (SK_ID_CURR) WHERE s.p IS NOT NULL AND a.TARGET IS NOT NULL),
q AS (SELECT quantile_cont(p, 0.33) AS q1, quantile_cont(p, 0.66) AS q2 FROM b),
seg AS (SELECT b.*, (1.0 - p) * 1000 AS score,
          CASE WHEN p <= q1 THEN 'low_risk' WHEN p <= q2 THEN 'medium_risk' ELSE 'high_risk' END AS risk_segment FROM b, q),
v AS (SELECT *, CASE WHEN score > 700 THEN 'APPROVE' WHEN score >= 400 THEN 'MANUAL REVIEW' ELSE 'DECLINE' END AS verdict_a,
        CASE WHEN score > (CASE risk_segment WHEN 'low_risk' THEN 650 WHEN 'medium_risk' THEN 700 ELSE 750 END) THEN 'APPROVE'
             WHEN score >= (CASE risk_segment WHEN 'low_risk' THEN 350 WHEN 'medium_risk' THEN 400 ELSE 450 END) THEN 'MANUAL REVIEW'
             ELSE 'DECLINE' END AS verdict_b FROM seg)
SELECT SK_ID_CURR, TARGET, risk_segment,
  verdict_a, CASE verdict_a WHEN 'APPROVE' THEN CASE WHEN TARGET = 1 THEN -10000.0 ELSE 2000.0 END
             WHEN 'MANUAL REVIEW' THEN CASE WHEN TARGET = 1 THEN -200.0 ELSE 1800.0 END
             ELSE CASE WHEN TARGET = 1 THEN 0.0 ELSE -500.0 END END AS profit_a,
  verdict_b, CASE verdict_b WHEN 'APPROVE' THEN CASE WHEN TARGET = 1 THEN -10000.0 ELSE 2000.0 END
             WHEN 'MANUAL REVIEW' THEN CASE WHEN TARGET = 1 THEN -200.0 ELSE 1800.0 END
             ELSE CASE WHEN TARGET = 1 THEN 0.0 ELSE -500.0 END END AS profit_b
FROM v
