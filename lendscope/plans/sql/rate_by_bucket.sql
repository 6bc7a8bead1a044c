-- Default percent per right-closed decile bin of every numeric applicant column.
WITH a AS (SELECT DISTINCT * FROM application),
f AS (SELECT * FROM (UNPIVOT (SELECT SK_ID_CURR, TARGET, CAST(COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE)) AS DOUBLE) FROM a) ON COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET)) INTO NAME variable VALUE value)
      WHERE value IS NOT NULL),
e AS (SELECT variable, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
      FROM f GROUP BY variable),
b AS (SELECT f.*, e.edges, len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < f.value)) AS bin FROM f JOIN e USING (variable)),
g AS (SELECT variable, bin, any_value(edges) AS edges, count(*) AS applicants, 100.0 * avg(TARGET) AS default_pct
      FROM b GROUP BY variable, bin)
SELECT variable, CAST(bin AS INTEGER) AS bin, edges[bin + 1] AS lo, coalesce(edges[bin + 2], edges[bin + 1]) AS hi,
       applicants, default_pct, (SELECT 100.0 * avg(TARGET) FROM a) AS global_pct
FROM g
