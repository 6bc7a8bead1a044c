-- Long one-hot form of bureau status and type over the values seen in the table.
WITH v AS (SELECT DISTINCT 'CREDIT_ACTIVE' AS col, CREDIT_ACTIVE AS val FROM bureau WHERE CREDIT_ACTIVE IS NOT NULL
           UNION SELECT DISTINCT 'CREDIT_TYPE', CREDIT_TYPE FROM bureau WHERE CREDIT_TYPE IS NOT NULL)
SELECT b.SK_ID_BUREAU, b.SK_ID_CURR, 'bu_' || v.col || '_' || v.val AS dummy_name,
  CAST(CASE WHEN (v.col = 'CREDIT_ACTIVE' AND b.CREDIT_ACTIVE = v.val) OR (v.col = 'CREDIT_TYPE' AND b.CREDIT_TYPE = v.val)
       THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM bureau b CROSS JOIN v
