-- Side-by-side summary of each request feature: applicant population versus valid requests.
WITH first AS (SELECT request_id, arg_min(SK_ID_CURR, received_at) AS row_id, min(received_at) AS received_at,
                 arg_min(payload, received_at) AS payload FROM appraisal_requests GROUP BY request_id),
p0 AS (SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS jp FROM first),
p AS (SELECT *, coalesce(json_type(jp) = 'OBJECT', false) AS is_obj FROM p0),
q AS (SELECT *, CASE WHEN is_obj AND json_type(jp, '$.SK_ID_CURR') IN ('BIGINT', 'UBIGINT')
                     THEN TRY_CAST(json_extract_string(jp, '$.SK_ID_CURR') AS BIGINT) END AS pid FROM p),
v AS (SELECT request_id, coalesce(pid, row_id) AS client_id, received_at, jp,
  CASE WHEN NOT is_obj THEN 'malformed_json'
       WHEN pid IS NULL AND row_id IS NULL THEN 'missing_id'
       WHEN pid IS NOT NULL AND row_id IS NOT NULL AND pid <> row_id THEN 'id_mismatch'
       WHEN coalesce(json_type(jp, '$.features'), '') <> 'OBJECT' THEN 'missing_features'
       WHEN coalesce(json_type(jp, '$.features.AMT_INCOME_TOTAL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.AMT_CREDIT') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.AMT_ANNUITY') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.AMT_GOODS_PRICE') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.DAYS_BIRTH') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.DAYS_EMPLOYED') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.EXT_SOURCE_1') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.EXT_SOURCE_2') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.EXT_SOURCE_3') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.REGION_RATING_CLIENT_W_CITY') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.CNT_CHILDREN') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR coalesce(json_type(jp, '$.features.OWN_CAR_AGE') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) THEN 'bad_type'
       WHEN TRY_CAST(json_extract_string(jp, '$.features.AMT_INCOME_TOTAL') AS DOUBLE) < 0 THEN 'negative_income'
  END AS reason FROM q),
cur AS (SELECT TRY_CAST(json_extract_string(jp, '$.features.AMT_INCOME_TOTAL') AS DOUBLE) AS AMT_INCOME_TOTAL, TRY_CAST(json_extract_string(jp, '$.features.AMT_CREDIT') AS DOUBLE) AS AMT_CREDIT, TRY_CAST(json_extract_string(jp, '$.features.AMT_ANNUITY') AS DOUBLE) AS AMT_ANNUITY, TRY_CAST(json_extract_string(jp, '$.features.AMT_GOODS_PRICE') AS DOUBLE) AS AMT_GOODS_PRICE, TRY_CAST(json_extract_string(jp, '$.features.DAYS_BIRTH') AS DOUBLE) AS DAYS_BIRTH, TRY_CAST(json_extract_string(jp, '$.features.DAYS_EMPLOYED') AS DOUBLE) AS DAYS_EMPLOYED, TRY_CAST(json_extract_string(jp, '$.features.EXT_SOURCE_1') AS DOUBLE) AS EXT_SOURCE_1, TRY_CAST(json_extract_string(jp, '$.features.EXT_SOURCE_2') AS DOUBLE) AS EXT_SOURCE_2, TRY_CAST(json_extract_string(jp, '$.features.EXT_SOURCE_3') AS DOUBLE) AS EXT_SOURCE_3, TRY_CAST(json_extract_string(jp, '$.features.REGION_RATING_CLIENT_W_CITY') AS DOUBLE) AS REGION_RATING_CLIENT_W_CITY, TRY_CAST(json_extract_string(jp, '$.features.CNT_CHILDREN') AS DOUBLE) AS CNT_CHILDREN, TRY_CAST(json_extract_string(jp, '$.features.OWN_CAR_AGE') AS DOUBLE) AS OWN_CAR_AGE, CASE WHEN json_type(jp, '$.features.CODE_GENDER') = 'VARCHAR' THEN json_extract_string(jp, '$.features.CODE_GENDER') END AS CODE_GENDER, CASE WHEN json_type(jp, '$.features.NAME_INCOME_TYPE') = 'VARCHAR' THEN json_extract_string(jp, '$.features.NAME_INCOME_TYPE') END AS NAME_INCOME_TYPE, CASE WHEN json_type(jp, '$.features.NAME_EDUCATION_TYPE') = 'VARCHAR' THEN json_extract_string(jp, '$.features.NAME_EDUCATION_TYPE') END AS NAME_EDUCATION_TYPE, CASE WHEN json_type(jp, '$.features.NAME_FAMILY_STATUS') = 'VARCHAR' THEN json_extract_string(jp, '$.features.NAME_FAMILY_STATUS') END AS NAME_FAMILY_STATUS, CASE WHEN json_type(jp, '$.features.NAME_HOUSING_TYPE') = 'VARCHAR' THEN json_extract_string(jp, '$.features.NAME_HOUSING_TYPE') END AS NAME_HOUSING_TYPE, CASE WHEN json_type(jp, '$.features.OCCUPATION_TYPE') = 'VARCHAR' THEN json_extract_string(jp, '$.features.OCCUPATION_TYPE') END AS OCCUPATION_TYPE, CASE WHEN json_type(jp, '$.features.ORGANIZATION_TYPE') = 'VARCHAR' THEN json_extract_string(jp, '$.features.ORGANIZATION_TYPE') END AS ORGANIZATION_TYPE, CASE WHEN json_type(jp, '$.features.FLAG_OWN_CAR') = 'VARCHAR' THEN json_extract_string(jp, '$.features.FLAG_OWN_CAR') END AS FLAG_OWN_CAR FROM v WHERE reason IS NULL),
base AS (SELECT DISTINCT * FROM application),
st AS (
  SELECT 'baseline' AS side, 'AMT_INCOME_TOTAL' AS field, 'numeric' AS kind, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS num, NULL::VARCHAR AS text FROM base
  UNION ALL
  SELECT 'baseline' AS side, 'AMT_CREDIT' AS field, 'numeric' AS kind, CAST(AMT_CREDIT AS DOUBLE) AS num, NULL::VARCHAR AS text FROM base
  UNION ALL
  SELECT 'baseline' AS side, 'AMT_ANNUITY' AS field, 'numeric' AS kind, CAST(AMT_ANNUITY AS DOUBLE) AS num, NULL::VARCHAR AS text FROM base
  UNION ALL
  SELECT 'baseline' AS side, 'AMT_GOODS_PRICE' AS field, 'numeric' AS kind, CAST(AMT_GOODS_PRICE AS DOUBLE) AS num, NULL::VARCHAR AS text FROM base
  UNION ALL
  SELECT 'baseline' AS side, 'DAYS_BIRTH' AS field, 'numeric' AS kind, CAST(DAYS_BIRTH AS DOUBLE) AS num, NULL::VARCHAR AS text FROM base
  UNION ALL
  SELECT 'baseline' AS side, 'DAYS_EMPLOYED' AS field, 'numeric' AS kind, CAST(DAYS_EMPLOYED AS DOUBLE) AS num, NULL::VARCHAR AS text FROM base
  UNION ALL
  SELECT 'baseline' AS side, 'EXT_SOURCE_1' AS field, 'numeric' AS kind, CAST(EXT_SOURCE_1 AS DOUBLE) AS num, NULL::VARCHAR AS text FROM base
  UNION ALL
  SELECT 'baseline' AS side, 'EXT_SOURCE_2' AS field, 'numeric' AS kind, CAST(EXT_SOURCE_2 AS DOUBLE) AS num, NULL::VARCHAR AS text FROM base
  UNION ALL
  SELECT 'baseline' AS side, 'EXT_SOURCE_3' AS field, 'numeric' AS kind, CAST(EXT_SOURCE_3 AS DOUBLE) AS num, NULL::VARCHAR AS text FROM base
  UNION ALL
  SELECT 'baseline' AS side, 'REGION_RATING_CLIENT_W_CITY' AS field, 'numeric' AS kind, CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE) AS num, NULL::VARCHAR AS text FROM base
  UNION ALL
  SELECT 'baseline' AS side, 'CNT_CHILDREN' AS field, 'numeric' AS kind, CAST(CNT_CHILDREN AS DOUBLE) AS num, NULL::VARCHAR AS text FROM base
  UNION ALL
  SELECT 'baseline' AS side, 'OWN_CAR_AGE' AS field, 'numeric' AS kind, CAST(OWN_CAR_AGE AS DOUBLE) AS num, NULL::VARCHAR AS text FROM base
  UNION ALL
  SELECT 'baseline', 'CODE_GENDER', 'string', NULL::DOUBLE, CAST(CODE_GENDER AS VARCHAR) FROM base
  UNION ALL
  SELECT 'baseline', 'NAME_INCOME_TYPE', 'string', NULL::DOUBLE, CAST(NAME_INCOME_TYPE AS VARCHAR) FROM base
  UNION ALL
  SELECT 'baseline', 'NAME_EDUCATION_TYPE', 'string', NULL::DOUBLE, CAST(NAME_EDUCATION_TYPE AS VARCHAR) FROM base
  UNION ALL
  SELECT 'baseline', 'NAME_FAMILY_STATUS', 'string', NULL::DOUBLE, CAST(NAME_FAMILY_STATUS AS VARCHAR) FROM base
  UNION ALL
  SELECT 'baseline', 'NAME_HOUSING_TYPE', 'string', NULL::DOUBLE, CAST(NAME_HOUSING_TYPE AS VARCHAR) FROM base
  UNION ALL
  SELECT 'baseline', 'OCCUPATION_TYPE', 'string', NULL::DOUBLE, CAST(OCCUPATION_TYPE AS VARCHAR) FROM base
  UNION ALL
  SELECT 'baseline', 'ORGANIZATION_TYPE', 'string', NULL::DOUBLE, CAST(ORGANIZATION_TYPE AS VARCHAR) FROM base
  UNION ALL
  SELECT 'baseline', 'FLAG_OWN_CAR', 'string', NULL::DOUBLE, CAST(FLAG_OWN_CAR AS VARCHAR) FROM base
  UNION ALL
  SELECT 'current', 'AMT_INCOME_TOTAL', 'numeric', AMT_INCOME_TOTAL, NULL::VARCHAR FROM cur
  UNION ALL
  SELECT 'current', 'AMT_CREDIT', 'numeric', AMT_CREDIT, NULL::VARCHAR FROM cur
  UNION ALL
  SELECT 'current', 'AMT_ANNUITY', 'numeric', AMT_ANNUITY, NULL::VARCHAR FROM cur
  UNION ALL
  SELECT 'current', 'AMT_GOODS_PRICE', 'numeric', AMT_GOODS_PRICE, NULL::VARCHAR FROM cur
  UNION ALL
  SELECT 'current', 'DAYS_BIRTH', 'numeric', DAYS_BIRTH, NULL::VARCHAR FROM cur
  UNION ALL
  SELECT 'current', 'DAYS_EMPLOYED', 'numeric', DAYS_EMPLOYED, NULL::VARCHAR FROM cur
  UNION ALL
  SELECT 'current', 'EXT_SOURCE_1', 'numeric', EXT_SOURCE_1, NULL::VARCHAR FROM cur
  UNION ALL
  SELECT 'current', 'EXT_SOURCE_2', 'numeric', EXT_SOURCE_2, NULL::VARCHAR FROM cur
  UNION ALL
  SELECT 'current', 'EXT_SOURCE_3', 'numeric', EXT_SOURCE_3, NULL::VARCHAR FROM cur
  UNION ALL
  SELECT 'current', 'REGION_RATING_CLIENT_W_CITY', 'numeric', REGION_RATING_CLIENT_W_CITY, NULL::VARCHAR FROM cur
  UNION ALL
  SELECT 'current', 'CNT_CHILDREN', 'numeric', CNT_CHILDREN, NULL::VARCHAR FROM cur
  UNION ALL
  SELECT 'current', 'OWN_CAR_AGE', 'numeric', OWN_CAR_AGE, NULL::VARCHAR FROM cur
  UNION ALL
  SELECT 'current', 'CODE_GENDER', 'string', NULL::DOUBLE, CODE_GENDER FROM cur
  UNION ALL
  SELECT 'current', 'NAME_INCOME_TYPE', 'string', NULL::DOUBLE, NAME_INCOME_TYPE FROM cur
  UNION ALL
  SELECT 'current', 'NAME_EDUCATION_TYPE', 'string', NULL::DOUBLE, NAME_EDUCATION_TYPE FROM cur
  UNION ALL
  SELECT 'current', 'NAME_FAMILY_STATUS', 'string', NULL::DOUBLE, NAME_FAMILY_STATUS FROM cur
  UNION ALL
  SELECT 'current', 'NAME_HOUSING_TYPE', 'string', NULL::DOUBLE, NAME_HOUSING_TYPE FROM cur
  UNION ALL
  SELECT 'current', 'OCCUPATION_TYPE', 'string', NULL::DOUBLE, OCCUPATION_TYPE FROM cur
  UNION ALL
  SELECT 'current', 'ORGANIZATION_TYPE', 'string', NULL::DOUBLE, ORGANIZATION_TYPE FROM cur
  UNION ALL
  SELECT 'current', 'FLAG_OWN_CAR', 'string', NULL::DOUBLE, FLAG_OWN_CAR FROM cur)
SELECT side, field, count(*) AS rows, count(*) FILTER (WHERE num IS NULL AND text IS NULL) AS nulls,
  count(DISTINCT coalesce(CAST(num AS VARCHAR), text)) AS distinct_values,
  avg(num) AS mean, stddev_samp(num) AS std, min(num) AS min, max(num) AS max
FROM st GROUP BY side, field
