-- Information value over decile bins with its verbal grade, one row per numeric column.
WITH a AS (SELECT DISTINCT * FROM application),
l AS (SELECT * FROM (UNPIVOT (SELECT SK_ID_CURR, TARGET, CAST(COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE)) AS DOUBLE) FROM a) ON COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET)) INTO NAME variable VALUE value)),
v AS (SELECT unnest(['CNT_CHILDREN','AMT_INCOME_TOTAL','AMT_CREDIT','AMT_ANNUITY','AMT_GOODS_PRICE',
        'REGION_POPULATION_RELATIVE','DAYS_BIRTH','DAYS_EMPLOYED','DAYS_REGISTRATION','DAYS_ID_PUBLISH','OWN_CAR_AGE',
        'FLAG_EMP_PHONE','FLAG_WORK_PHONE','FLAG_PHONE','CNT_FAM_MEMBERS','REGION_RATING_CLIENT_W_CITY',
        'HOUR_APPR_PROCESS_START','REG_CITY_NOT_LIVE_CITY','REG_CITY_NOT_WORK_CITY','EXT_SOURCE_1','EXT_SOURCE_2',
        'EXT_SOURCE_3','LIVINGAREA_AVG','DAYS_LAST_PHONE_CHANGE','FLAG_DOCUMENT_3','AMT_REQ_CREDIT_BUREAU_YEAR',
        'DEF_30_CNT_SOCIAL_CIRCLE']) AS variable),
f AS (SELECT * FROM l WHERE value IS NOT NULL AND TARGET IS NOT NULL),
e AS (SELECT variable, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges,
             count(DISTINCT value) AS nd, count(*) FILTER (WHERE TARGET = 1) AS nb, count(*) FILTER (WHERE TARGET = 0) AS ng
      FROM f GROUP BY variable),
b AS (SELECT f.variable, f.TARGET, e.nb, e.ng, len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < f.value)) AS bin
      FROM f JOIN e USING (variable) WHERE e.nd >= 2 AND e.nb > 0 AND e.ng > 0),
g AS (SELECT variable, bin, count(*) AS total, count(*) FILTER (WHERE TARGET = 1) AS bad, any_value(nb) AS nb,
             any_value(ng) AS ng FROM b GROUP BY variable, bin),
s AS (SELECT variable, CASE WHEN (total - bad) / ng = 0 THEN 1e-6 ELSE (total - bad) / ng END AS gs,
             CASE WHEN bad / nb = 0 THEN 1e-6 ELSE bad / nb END AS bs FROM g),
iv AS (SELECT variable, sum((gs - bs) * ln(gs / bs)) AS iv FROM s GROUP BY variable)
SELECT v.variable, iv.iv,
  CASE WHEN iv.iv IS NULL THEN 'Unknown' WHEN iv.iv < 0.02 THEN 'Useless' WHEN iv.iv < 0.1 THEN 'Weak'
       WHEN iv.iv < 0.3 THEN 'Medium' WHEN iv.iv < 0.5 THEN 'Strong' ELSE 'Suspicious (Too high)' END AS iv_interpretation
FROM v LEFT JOIN iv USING (variable)
