-- Applicants with their latest live-model probability and the truncated 0-1000 score.
WITH s AS (SELECT SK_ID_CURR, arg_max_null(CASE WHEN isnan(probability) THEN NULL ELSE probability END, scored_at) AS p
           FROM score_snapshots WHERE model_version = 'v0.3.0' GROUP BY SK_ID_CURR),
a AS (SELECT DISTINCT SK_ID_CURR, TARGET FROM application)
SELECT a.SK_ID_CURR, s.p, CAST(floor((1.0 - s.p) * 1000) AS INTEGER) AS credit_score
FROM a JOIN s USING (SK_ID_CURR) WHERE s.p IS NOT NULL
