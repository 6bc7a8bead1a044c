-- Weight of evidence per right-closed decile bin of every numeric applicant column.
WITH a AS (SELECT DISTINCT * FROM application),
l AS (SELECT * FROM (UNPIVOT (SELECT SK_ID_CURR, TARGET, CAST(COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE)) AS DOUBLE) FROM a) ON COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET)) INTO NAME variable VALUE value)
      WHERE value IS NOT NULL AND TARGET IS NOT NULL),
e AS (SELECT variable, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges,
             count(DISTINCT value) AS nd, count(*) FILTER (WHERE TARGET = 1) AS nb, count(*) FILTER (WHERE TARGET = 0) AS ng
      FROM l GROUP BY variable),
b AS (SELECT l.variable, l.TARGET, e.edges, e.nb, e.ng,
             len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < l.value)) AS bin
      FROM l JOIN e USING (variable) WHERE e.nd >= 2 AND e.nb > 0 AND e.ng > 0),
g AS (SELECT variable, bin, any_value(edges) AS edges, count(*) AS total, count(*) FILTER (WHERE TARGET = 1) AS bad,
             any_value(nb) AS nb, any_value(ng) AS ng FROM b GROUP BY variable, bin),
s AS (SELECT *, total - bad AS good,
             CASE WHEN (total - bad) / ng = 0 THEN 1e-6 ELSE (total - bad) / ng END AS good_share,
             CASE WHEN bad / nb = 0 THEN 1e-6 ELSE bad / nb END AS bad_share FROM g)
SELECT variable, CAST(bin AS INTEGER) AS bin, edges[bin + 1] AS lo, edges[bin + 2] AS hi, total, bad, good,
       good_share, bad_share, ln(good_share / bad_share) AS woe,
       (good_share - bad_share) * ln(good_share / bad_share) AS iv_part
FROM s
