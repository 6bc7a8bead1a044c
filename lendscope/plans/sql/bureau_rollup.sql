-- Per applicant: credit ages, amounts, debts and shares of credits by status and type.
WITH n AS (SELECT SK_ID_CURR, count(*) AS rows_, min(DAYS_CREDIT) AS DAYS_CREDIT_MIN,
  max(DAYS_CREDIT) AS DAYS_CREDIT_MAX, avg(DAYS_CREDIT) AS DAYS_CREDIT_MEAN,
  coalesce(sum(AMT_CREDIT_SUM), 0.0) AS AMT_CREDIT_SUM_SUM, avg(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_MEAN,
  max(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_MAX,
  coalesce(sum(AMT_CREDIT_SUM_DEBT), 0.0) AS AMT_CREDIT_SUM_DEBT_SUM,
  avg(AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT_MEAN, max(AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT_MAX
  FROM bureau GROUP BY SK_ID_CURR),
a AS (SELECT SK_ID_CURR, CREDIT_ACTIVE AS k, count(*) AS c FROM bureau WHERE CREDIT_ACTIVE IS NOT NULL GROUP BY 1, 2),
t AS (SELECT SK_ID_CURR, CREDIT_TYPE AS k, count(*) AS c FROM bureau WHERE CREDIT_TYPE IS NOT NULL GROUP BY 1, 2),
am AS (SELECT a.SK_ID_CURR, map_from_entries(list(struct_pack(k := a.k, v := a.c / n.rows_))) AS active_share
       FROM a JOIN n USING (SK_ID_CURR) GROUP BY a.SK_ID_CURR),
tm AS (SELECT t.SK_ID_CURR, map_from_entries(list(struct_pack(k := t.k, v := t.c / n.rows_))) AS type_share
       FROM t JOIN n USING (SK_ID_CURR) GROUP BY t.SK_ID_CURR)
SELECT n.* EXCLUDE (rows_), coalesce(am.active_share, MAP {}) AS active_share,
       coalesce(tm.type_share, MAP {}) AS type_share
FROM n LEFT JOIN am USING (SK_ID_CURR) LEFT JOIN tm USING (SK_ID_CURR)
