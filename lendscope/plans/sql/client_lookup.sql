-- Every id named in the request stream: known or not, request count and core fields.
WITH r AS (SELECT SK_ID_CURR, count(*) AS request_count FROM appraisal_requests WHERE SK_ID_CURR IS NOT NULL GROUP BY 1),
a AS (SELECT DISTINCT SK_ID_CURR, AMT_INCOME_TOTAL, AMT_CREDIT, NAME_INCOME_TYPE, EXT_SOURCE_2 FROM application)
SELECT r.SK_ID_CURR, a.SK_ID_CURR IS NOT NULL AS found, r.request_count, a.AMT_INCOME_TOTAL, a.AMT_CREDIT,
       a.NAME_INCOME_TYPE, a.EXT_SOURCE_2
FROM r LEFT JOIN a USING (SK_ID_CURR)
