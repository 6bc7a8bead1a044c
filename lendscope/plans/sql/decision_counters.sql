-- Decisions per strategy and verdict over the whole request stream.
WITH first AS (SELECT request_id, arg_min(SK_ID_CURR, received_at) AS row_id, min(received_at) AS received_at,
                 arg_min(event_time, received_at) AS event_time,
                 arg_min(payload, received_at) AS payload FROM appraisal_requests GROUP BY request_id),
p0 AS (SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS jp FROM first),
p AS (SELECT *, coalesce(json_type(jp) = 'OBJECT', false) AS is_obj FROM p0),
q AS (SELECT *, CASE WHEN is_obj AND json_type(jp, '$.SK_ID_CURR') IN ('BIGINT', 'UBIGINT')
                     THEN TRY_CAST(json_extract_string(jp, '$.SK_ID_CURR') AS BIGINT) END AS pid FROM p),
v AS (SELECT request_id, coalesce(pid, row_id) AS client_id, received_at, event_time, jp,
  CASE WHEN NOT is_obj THEN 'malformed_json'
       WHEN pid IS NULL AND row_id IS NULL THEN 'missing_id'
       WHEN pid IS NOT NULL AND row_id IS NOT NULL AND pid <> row_id THEN 'id_mismatch'
       WHEN coalesce(json_type(jp, '$.features'), '') <> 'OBJECT' THEN 'missing_features'
       WHEN coalesce(json_type(jp, '$.features.AMT_INCOME_TOTAL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.AMT_CREDIT') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.AMT_ANNUITY') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.AMT_GOODS_PRICE') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.DAYS_BIRTH') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.DAYS_EMPLOYED') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.EXT_SOURCE_1') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.EXT_SOURCE_2') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.EXT_SOURCE_3') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.REGION_RATING_CLIENT_W_CITY') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.CNT_CHILDREN') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.OWN_CAR_AGE') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) THEN 'bad_type'
       WHEN TRY_CAST(json_extract_string(jp, '$.features.AMT_INCOME_TOTAL') AS DOUBLE) < 0 THEN 'negative_income'
  END AS reason FROM q),
s AS (SELECT SK_ID_CURR, arg_max_null(CASE WHEN isnan(probability) THEN NULL ELSE probability END, scored_at) AS p
      FROM score_snapshots WHERE model_version = 'v0.3.0' GROUP BY SK_ID_CURR),
known AS (SELECT DISTINCT SK_ID_CURR FROM application),
d0 AS (SELECT v.request_id, v.client_id, v.received_at, v.event_time, s.p,
          CAST(floor((1.0 - s.p) * 1000) AS INTEGER) AS credit_score,
          CASE WHEN CAST(('0x' || substr(md5(CAST(v.client_id AS VARCHAR)), 25, 8)) AS BIGINT) % 2 = 0 THEN 'B' ELSE 'A' END AS strategy_used,
          CASE WHEN s.p <= 0.05 THEN 'low_risk' WHEN s.p <= 0.15 THEN 'medium_risk' ELSE 'high_risk' END AS seg
       FROM v JOIN known ON known.SK_ID_CURR = v.client_id JOIN s ON s.SK_ID_CURR = v.client_id
       WHERE v.reason IS NULL AND s.p IS NOT NULL),
d1 AS (SELECT *, CASE WHEN strategy_used = 'A' THEN 700 WHEN seg = 'low_risk' THEN 650 WHEN seg = 'medium_risk' THEN 700 ELSE 750 END AS ap,
                 CASE WHEN strategy_used = 'A' THEN 400 WHEN seg = 'low_risk' THEN 350 WHEN seg = 'medium_risk' THEN 400 ELSE 450 END AS de FROM d0),
dec AS (SELECT request_id, client_id, received_at AS timestamp, event_time, p AS probability_of_default, credit_score, strategy_used,
          CASE WHEN credit_score > ap THEN 'APPROVE' WHEN credit_score >= de THEN 'MANUAL REVIEW' ELSE 'DECLINE' END AS verdict,
          CASE WHEN credit_score > ap THEN 'LOW' WHEN credit_score >= de THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level
        FROM d1)
SELECT strategy_used, verdict, count(*) AS decisions FROM dec GROUP BY 1, 2
