-- Columns worth modelling: numerics with predictive power of at least 0.01, key, label and strings.
WITH a AS (SELECT DISTINCT * FROM application),
f AS (SELECT * FROM (UNPIVOT (SELECT SK_ID_CURR, TARGET, CAST(COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE)) AS DOUBLE) FROM a) ON COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET)) INTO NAME variable VALUE value)
      WHERE value IS NOT NULL AND TARGET IS NOT NULL),
c AS (SELECT variable, value, count(*) FILTER (WHERE TARGET = 1) AS nb, count(*) FILTER (WHERE TARGET = 0) AS ng FROM f GROUP BY 1, 2),
r AS (SELECT *, coalesce(sum(ng) OVER (PARTITION BY variable ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS gb FROM c),
auc AS (SELECT variable, count(*) AS nd, sum(nb * (gb + ng / 2.0)) / nullif(sum(nb) * sum(ng), 0) AS auc FROM r GROUP BY variable),
m AS (SELECT variable, count(*) AS n, avg(value) AS mu FROM f GROUP BY variable),
mo AS (SELECT variable, avg(power(value - mu, 2)) AS m2, avg(power(value - mu, 3)) AS m3, avg(power(value - mu, 4)) AS m4
       FROM f JOIN m USING (variable) GROUP BY variable),
e AS (SELECT variable, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges,
             count(DISTINCT value) AS nd, count(*) FILTER (WHERE TARGET = 1) AS nb, count(*) FILTER (WHERE TARGET = 0) AS ng
      FROM f GROUP BY variable),
b AS (SELECT f.variable, f.TARGET, e.nb, e.ng, len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < f.value)) AS bin
      FROM f JOIN e USING (variable) WHERE e.nd >= 2 AND e.nb > 0 AND e.ng > 0),
g AS (SELECT variable, bin, count(*) AS total, count(*) FILTER (WHERE TARGET = 1) AS bad, any_value(nb) AS nb,
             any_value(ng) AS ng FROM b GROUP BY variable, bin),
s AS (SELECT variable, CASE WHEN (total - bad) / ng = 0 THEN 1e-6 ELSE (total - bad) / ng END AS gs,
             CASE WHEN bad / nb = 0 THEN 1e-6 ELSE bad / nb END AS bs FROM g),
iv AS (SELECT variable, sum((gs - bs) * ln(gs / bs)) AS iv FROM s GROUP BY variable),
au AS (SELECT auc.variable,
  CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness, CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis,
  auc.auc, iv.iv,
  CASE WHEN contains(upper(auc.variable), 'EXT_SOURCE') THEN 'Extern Scores'
       WHEN regexp_matches(upper(auc.variable), 'YEARS_BIRTH|YEARS_EMPLOYED|EDUCATION|GENDER|FAMILY_STATUS') THEN 'Client Profile'
       WHEN regexp_matches(upper(auc.variable), 'DAYS_CREDIT|BUREAU') OR starts_with(upper(auc.variable), 'BU_') THEN 'Bureau'
       WHEN starts_with(upper(auc.variable), 'PRV_') AND NOT regexp_matches(upper(auc.variable), 'INST_|POS_|CC_') THEN 'Previous Applications'
       WHEN regexp_matches(upper(auc.variable), 'INST_|POS_|CC_|PAYMENT|BALANCE') THEN 'Intern aggregations'
       WHEN regexp_matches(upper(auc.variable), '^(AMT_|CNT_|DAYS_)') THEN 'Financial' ELSE 'Others' END AS pillar,
  abs(auc.auc - 0.5) AS predictive_power,
  CASE WHEN iv.iv IS NULL THEN 'Unknown' WHEN iv.iv < 0.02 THEN 'Useless' WHEN iv.iv < 0.1 THEN 'Weak'
       WHEN iv.iv < 0.3 THEN 'Medium' WHEN iv.iv < 0.5 THEN 'Strong' ELSE 'Suspicious (Too high)' END AS iv_interpretation
  FROM auc JOIN mo USING (variable) LEFT JOIN iv USING (variable) ),
typed AS (SELECT column_name, column_type AS data_type FROM (DESCRIBE application))
SELECT typed.column_name,
  CASE WHEN typed.column_name IN ('SK_ID_CURR', 'TARGET') OR typed.data_type = 'VARCHAR' THEN NULL
       ELSE au.predictive_power END AS predictive_power,
  typed.column_name IN ('SK_ID_CURR', 'TARGET') OR typed.data_type = 'VARCHAR' OR coalesce(au.predictive_power >= 0.01, false) AS kept
FROM typed LEFT JOIN au ON au.variable = typed.column_name
