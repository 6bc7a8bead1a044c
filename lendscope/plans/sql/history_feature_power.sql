-- AUC and information value of every applicant-level bureau and previous-loan summary.
WITH ir AS (SELECT DISTINCT * FROM installments_payments),
inst AS (SELECT SK_ID_PREV,
  max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS INST_DAYS_DIFF_MAX, avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS INST_DAYS_DIFF_MEAN,
  coalesce(sum(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT), 0.0) AS INST_DAYS_DIFF_SUM,
  max(AMT_INSTALMENT - AMT_PAYMENT) AS INST_AMT_DIFF_MAX, avg(AMT_INSTALMENT - AMT_PAYMENT) AS INST_AMT_DIFF_MEAN,
  coalesce(sum(AMT_INSTALMENT - AMT_PAYMENT), 0.0) AS INST_AMT_DIFF_SUM,
  max(AMT_INSTALMENT) AS AMT_INSTALMENT_MAX, avg(AMT_INSTALMENT) AS AMT_INSTALMENT_MEAN, coalesce(sum(AMT_INSTALMENT), 0.0) AS AMT_INSTALMENT_SUM,
  min(AMT_PAYMENT) AS AMT_PAYMENT_MIN, max(AMT_PAYMENT) AS AMT_PAYMENT_MAX, avg(AMT_PAYMENT) AS AMT_PAYMENT_MEAN,
  coalesce(sum(AMT_PAYMENT), 0.0) AS AMT_PAYMENT_SUM FROM ir GROUP BY SK_ID_PREV),
pr AS (SELECT DISTINCT * FROM pos_cash_balance),
pos AS (SELECT SK_ID_PREV, max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX, avg(MONTHS_BALANCE) AS MONTHS_BALANCE_MEAN,
  count(*) AS MONTHS_BALANCE_SIZE, max(SK_DPD) AS SK_DPD_MAX_X, avg(SK_DPD) AS SK_DPD_MEAN_X,
  max(SK_DPD_DEF) AS SK_DPD_DEF_MAX, avg(SK_DPD_DEF) AS SK_DPD_DEF_MEAN FROM pr GROUP BY SK_ID_PREV),
card AS (SELECT SK_ID_PREV, max(AMT_BALANCE) AS AMT_BALANCE_MAX, avg(AMT_BALANCE) AS AMT_BALANCE_MEAN,
  coalesce(sum(AMT_BALANCE), 0.0) AS AMT_BALANCE_SUM, max(AMT_CREDIT_LIMIT_ACTUAL) AS AMT_CREDIT_LIMIT_ACTUAL_MAX,
  avg(AMT_CREDIT_LIMIT_ACTUAL) AS AMT_CREDIT_LIMIT_ACTUAL_MEAN, max(SK_DPD) AS SK_DPD_MAX_Y, avg(SK_DPD) AS SK_DPD_MEAN_Y
  FROM credit_card_balance GROUP BY SK_ID_PREV),
hub AS (SELECT * FROM previous_application LEFT JOIN inst USING (SK_ID_PREV) LEFT JOIN pos USING (SK_ID_PREV)
        LEFT JOIN card USING (SK_ID_PREV)),
prv AS (SELECT SK_ID_CURR,
  CAST(min(AMT_ANNUITY) AS DOUBLE) AS PRV_AMT_ANNUITY_MIN, CAST(max(AMT_ANNUITY) AS DOUBLE) AS PRV_AMT_ANNUITY_MAX, avg(AMT_ANNUITY) AS PRV_AMT_ANNUITY_MEAN,
  CAST(min(AMT_APPLICATION) AS DOUBLE) AS PRV_AMT_APPLICATION_MIN, CAST(max(AMT_APPLICATION) AS DOUBLE) AS PRV_AMT_APPLICATION_MAX, avg(AMT_APPLICATION) AS PRV_AMT_APPLICATION_MEAN,
  CAST(min(AMT_CREDIT) AS DOUBLE) AS PRV_AMT_CREDIT_MIN, CAST(max(AMT_CREDIT) AS DOUBLE) AS PRV_AMT_CREDIT_MAX, avg(AMT_CREDIT) AS PRV_AMT_CREDIT_MEAN,
  CAST(min(AMT_GOODS_PRICE) AS DOUBLE) AS PRV_AMT_GOODS_PRICE_MIN, CAST(max(AMT_GOODS_PRICE) AS DOUBLE) AS PRV_AMT_GOODS_PRICE_MAX, avg(AMT_GOODS_PRICE) AS PRV_AMT_GOODS_PRICE_MEAN,
  CAST(min(DAYS_DECISION) AS DOUBLE) AS PRV_DAYS_DECISION_MIN, CAST(max(DAYS_DECISION) AS DOUBLE) AS PRV_DAYS_DECISION_MAX, avg(DAYS_DECISION) AS PRV_DAYS_DECISION_MEAN,
  avg(HOUR_APPR_PROCESS_START) AS PRV_HOUR_APPR_PROCESS_START_MEAN, avg(AMT_DOWN_PAYMENT) AS PRV_AMT_DOWN_PAYMENT_MEAN,
  avg(SELLERPLACE_AREA) AS PRV_SELLERPLACE_AREA_MEAN, avg(CNT_PAYMENT) AS PRV_CNT_PAYMENT_MEAN,
  avg(DAYS_FIRST_DRAWING) AS PRV_DAYS_FIRST_DRAWING_MEAN, avg(DAYS_FIRST_DUE) AS PRV_DAYS_FIRST_DUE_MEAN,
  avg(DAYS_LAST_DUE_1ST_VERSION) AS PRV_DAYS_LAST_DUE_1ST_VERSION_MEAN, avg(DAYS_LAST_DUE) AS PRV_DAYS_LAST_DUE_MEAN,
  avg(DAYS_TERMINATION) AS PRV_DAYS_TERMINATION_MEAN, avg(NFLAG_INSURED_ON_APPROVAL) AS PRV_NFLAG_INSURED_ON_APPROVAL_MEAN,
  avg(INST_DAYS_DIFF_MAX) AS PRV_INST_DAYS_DIFF_MAX_MEAN, avg(INST_DAYS_DIFF_MEAN) AS PRV_INST_DAYS_DIFF_MEAN_MEAN,
  avg(INST_DAYS_DIFF_SUM) AS PRV_INST_DAYS_DIFF_SUM_MEAN, avg(INST_AMT_DIFF_MAX) AS PRV_INST_AMT_DIFF_MAX_MEAN,
  avg(INST_AMT_DIFF_MEAN) AS PRV_INST_AMT_DIFF_MEAN_MEAN, avg(INST_AMT_DIFF_SUM) AS PRV_INST_AMT_DIFF_SUM_MEAN,
  avg(AMT_INSTALMENT_MAX) AS PRV_AMT_INSTALMENT_MAX_MEAN, avg(AMT_INSTALMENT_MEAN) AS PRV_AMT_INSTALMENT_MEAN_MEAN,
  avg(AMT_INSTALMENT_SUM) AS PRV_AMT_INSTALMENT_SUM_MEAN, avg(AMT_PAYMENT_MIN) AS PRV_AMT_PAYMENT_MIN_MEAN,
  avg(AMT_PAYMENT_MAX) AS PRV_AMT_PAYMENT_MAX_MEAN, avg(AMT_PAYMENT_MEAN) AS PRV_AMT_PAYMENT_MEAN_MEAN,
  avg(AMT_PAYMENT_SUM) AS PRV_AMT_PAYMENT_SUM_MEAN, avg(MONTHS_BALANCE_MAX) AS PRV_MONTHS_BALANCE_MAX_MEAN,
  avg(MONTHS_BALANCE_MEAN) AS PRV_MONTHS_BALANCE_MEAN_MEAN, avg(MONTHS_BALANCE_SIZE) AS PRV_MONTHS_BALANCE_SIZE_MEAN,
  avg(SK_DPD_MAX_X) AS PRV_SK_DPD_MAX_X_MEAN, avg(SK_DPD_MEAN_X) AS PRV_SK_DPD_MEAN_X_MEAN,
  avg(SK_DPD_DEF_MAX) AS PRV_SK_DPD_DEF_MAX_MEAN, avg(SK_DPD_DEF_MEAN) AS PRV_SK_DPD_DEF_MEAN_MEAN,
  avg(AMT_BALANCE_MAX) AS PRV_AMT_BALANCE_MAX_MEAN, avg(AMT_BALANCE_MEAN) AS PRV_AMT_BALANCE_MEAN_MEAN,
  avg(AMT_BALANCE_SUM) AS PRV_AMT_BALANCE_SUM_MEAN, avg(AMT_CREDIT_LIMIT_ACTUAL_MAX) AS PRV_AMT_CREDIT_LIMIT_ACTUAL_MAX_MEAN,
  avg(AMT_CREDIT_LIMIT_ACTUAL_MEAN) AS PRV_AMT_CREDIT_LIMIT_ACTUAL_MEAN_MEAN, avg(SK_DPD_MAX_Y) AS PRV_SK_DPD_MAX_Y_MEAN,
  avg(SK_DPD_MEAN_Y) AS PRV_SK_DPD_MEAN_Y_MEAN
FROM hub GROUP BY SK_ID_CURR),
bu AS (SELECT SK_ID_CURR, min(DAYS_CREDIT) AS DAYS_CREDIT_MIN, max(DAYS_CREDIT) AS DAYS_CREDIT_MAX,
  avg(DAYS_CREDIT) AS DAYS_CREDIT_MEAN, coalesce(sum(AMT_CREDIT_SUM), 0.0) AS AMT_CREDIT_SUM_SUM,
  avg(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_MEAN, max(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_MAX,
  coalesce(sum(AMT_CREDIT_SUM_DEBT), 0.0) AS AMT_CREDIT_SUM_DEBT_SUM, avg(AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT_MEAN,
  max(AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT_MAX FROM bureau GROUP BY SK_ID_CURR),
w AS (SELECT a.SK_ID_CURR, a.TARGET, CAST(DAYS_CREDIT_MIN AS DOUBLE) AS DAYS_CREDIT_MIN, CAST(DAYS_CREDIT_MAX AS DOUBLE) AS DAYS_CREDIT_MAX, CAST(DAYS_CREDIT_MEAN AS DOUBLE) AS DAYS_CREDIT_MEAN, CAST(AMT_CREDIT_SUM_SUM AS DOUBLE) AS AMT_CREDIT_SUM_SUM, CAST(AMT_CREDIT_SUM_MEAN AS DOUBLE) AS AMT_CREDIT_SUM_MEAN, CAST(AMT_CREDIT_SUM_MAX AS DOUBLE) AS AMT_CREDIT_SUM_MAX, CAST(AMT_CREDIT_SUM_DEBT_SUM AS DOUBLE) AS AMT_CREDIT_SUM_DEBT_SUM, CAST(AMT_CREDIT_SUM_DEBT_MEAN AS DOUBLE) AS AMT_CREDIT_SUM_DEBT_MEAN, CAST(AMT_CREDIT_SUM_DEBT_MAX AS DOUBLE) AS AMT_CREDIT_SUM_DEBT_MAX, CAST(PRV_AMT_ANNUITY_MIN AS DOUBLE) AS PRV_AMT_ANNUITY_MIN, CAST(PRV_AMT_ANNUITY_MAX AS DOUBLE) AS PRV_AMT_ANNUITY_MAX, CAST(PRV_AMT_ANNUITY_MEAN AS DOUBLE) AS PRV_AMT_ANNUITY_MEAN, CAST(PRV_AMT_APPLICATION_MIN AS DOUBLE) AS PRV_AMT_APPLICATION_MIN, CAST(PRV_AMT_APPLICATION_MAX AS DOUBLE) AS PRV_AMT_APPLICATION_MAX, CAST(PRV_AMT_APPLICATION_MEAN AS DOUBLE) AS PRV_AMT_APPLICATION_MEAN, CAST(PRV_AMT_CREDIT_MIN AS DOUBLE) AS PRV_AMT_CREDIT_MIN, CAST(PRV_AMT_CREDIT_MAX AS DOUBLE) AS PRV_AMT_CREDIT_MAX, CAST(PRV_AMT_CREDIT_MEAN AS DOUBLE) AS PRV_AMT_CREDIT_MEAN, CAST(PRV_AMT_GOODS_PRICE_MIN AS DOUBLE) AS PRV_AMT_GOODS_PRICE_MIN, CAST(PRV_AMT_GOODS_PRICE_MAX AS DOUBLE) AS PRV_AMT_GOODS_PRICE_MAX, CAST(PRV_AMT_GOODS_PRICE_MEAN AS DOUBLE) AS PRV_AMT_GOODS_PRICE_MEAN, CAST(PRV_DAYS_DECISION_MIN AS DOUBLE) AS PRV_DAYS_DECISION_MIN, CAST(PRV_DAYS_DECISION_MAX AS DOUBLE) AS PRV_DAYS_DECISION_MAX, CAST(PRV_DAYS_DECISION_MEAN AS DOUBLE) AS PRV_DAYS_DECISION_MEAN, CAST(PRV_HOUR_APPR_PROCESS_START_MEAN AS DOUBLE) AS PRV_HOUR_APPR_PROCESS_START_MEAN, CAST(PRV_AMT_DOWN_PAYMENT_MEAN AS DOUBLE) AS PRV_AMT_DOWN_PAYMENT_MEAN, CAST(PRV_SELLERPLACE_AREA_MEAN AS DOUBLE) AS PRV_SELLERPLACE_AREA_MEAN, CAST(PRV_CNT_PAYMENT_MEAN AS DOUBLE) AS PRV_CNT_PAYMENT_MEAN, CAST(PRV_DAYS_FIRST_DRAWING_MEAN AS DOUBLE) AS PRV_DAYS_FIRST_DRAWING_MEAN, CAST(PRV_DAYS_FIRST_DUE_MEAN AS DOUBLE) AS PRV_DAYS_FIRST_DUE_MEAN, CAST(PRV_DAYS_LAST_DUE_1ST_VERSION_MEAN AS DOUBLE) AS PRV_DAYS_LAST_DUE_1ST_VERSION_MEAN, CAST(PRV_DAYS_LAST_DUE_MEAN AS DOUBLE) AS PRV_DAYS_LAST_DUE_MEAN, CAST(PRV_DAYS_TERMINATION_MEAN AS DOUBLE) AS PRV_DAYS_TERMINATION_MEAN, CAST(PRV_NFLAG_INSURED_ON_APPROVAL_MEAN AS DOUBLE) AS PRV_NFLAG_INSURED_ON_APPROVAL_MEAN, CAST(PRV_INST_DAYS_DIFF_MAX_MEAN AS DOUBLE) AS PRV_INST_DAYS_DIFF_MAX_MEAN, CAST(PRV_INST_DAYS_DIFF_MEAN_MEAN AS DOUBLE) AS PRV_INST_DAYS_DIFF_MEAN_MEAN, CAST(PRV_INST_DAYS_DIFF_SUM_MEAN AS DOUBLE) AS PRV_INST_DAYS_DIFF_SUM_MEAN, CAST(PRV_INST_AMT_DIFF_MAX_MEAN AS DOUBLE) AS PRV_INST_AMT_DIFF_MAX_MEAN, CAST(PRV_INST_AMT_DIFF_MEAN_MEAN AS DOUBLE) AS PRV_INST_AMT_DIFF_MEAN_MEAN, CAST(PRV_INST_AMT_DIFF_SUM_MEAN AS DOUBLE) AS PRV_INST_AMT_DIFF_SUM_MEAN, CAST(PRV_AMT_INSTALMENT_MAX_MEAN AS DOUBLE) AS PRV_AMT_INSTALMENT_MAX_MEAN, CAST(PRV_AMT_INSTALMENT_MEAN_MEAN AS DOUBLE) AS PRV_AMT_INSTALMENT_MEAN_MEAN, CAST(PRV_AMT_INSTALMENT_SUM_MEAN AS DOUBLE) AS PRV_AMT_INSTALMENT_SUM_MEAN, CAST(PRV_AMT_PAYMENT_MIN_MEAN AS DOUBLE) AS PRV_AMT_PAYMENT_MIN_MEAN, CAST(PRV_AMT_PAYMENT_MAX_MEAN AS DOUBLE) AS PRV_AMT_PAYMENT_MAX_MEAN, CAST(PRV_AMT_PAYMENT_MEAN_MEAN AS DOUBLE) AS PRV_AMT_PAYMENT_MEAN_MEAN, CAST(PRV_AMT_PAYMENT_SUM_MEAN AS DOUBLE) AS PRV_AMT_PAYMENT_SUM_MEAN, CAST(PRV_MONTHS_BALANCE_MAX_MEAN AS DOUBLE) AS PRV_MONTHS_BALANCE_MAX_MEAN, CAST(PRV_MONTHS_BALANCE_MEAN_MEAN AS DOUBLE) AS PRV_MONTHS_BALANCE_MEAN_MEAN, CAST(PRV_MONTHS_BALANCE_SIZE_MEAN AS DOUBLE) AS PRV_MONTHS_BALANCE_SIZE_MEAN, CAST(PRV_SK_DPD_MAX_X_MEAN AS DOUBLE) AS PRV_SK_DPD_MAX_X_MEAN, CAST(PRV_SK_DPD_MEAN_X_MEAN AS DOUBLE) AS PRV_SK_DPD_MEAN_X_MEAN, CAST(PRV_SK_DPD_DEF_MAX_MEAN AS DOUBLE) AS PRV_SK_DPD_DEF_MAX_MEAN, CAST(PRV_SK_DPD_DEF_MEAN_MEAN AS DOUBLE) AS PRV_SK_DPD_DEF_MEAN_MEAN, CAST(PRV_AMT_BALANCE_MAX_MEAN AS DOUBLE) AS PRV_AMT_BALANCE_MAX_MEAN, CAST(PRV_AMT_BALANCE_MEAN_MEAN AS DOUBLE) AS PRV_AMT_BALANCE_MEAN_MEAN, CAST(PRV_AMT_BALANCE_SUM_MEAN AS DOUBLE) AS PRV_AMT_BALANCE_SUM_MEAN, CAST(PRV_AMT_CREDIT_LIMIT_ACTUAL_MAX_MEAN AS DOUBLE) AS PRV_AMT_CREDIT_LIMIT_ACTUAL_MAX_MEAN, CAST(PRV_AMT_CREDIT_LIMIT_ACTUAL_MEAN_MEAN AS DOUBLE) AS PRV_AMT_CREDIT_LIMIT_ACTUAL_MEAN_MEAN, CAST(PRV_SK_DPD_MAX_Y_MEAN AS DOUBLE) AS PRV_SK_DPD_MAX_Y_MEAN, CAST(PRV_SK_DPD_MEAN_Y_MEAN AS DOUBLE) AS PRV_SK_DPD_MEAN_Y_MEAN
      FROM (SELECT DISTINCT SK_ID_CURR, TARGET FROM application) a LEFT JOIN bu USING (SK_ID_CURR) LEFT JOIN prv USING (SK_ID_CURR)),
f AS (SELECT * FROM (UNPIVOT w ON COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET)) INTO NAME variable VALUE value)
      WHERE value IS NOT NULL AND TARGET IS NOT NULL),
c AS (SELECT variable, value, count(*) FILTER (WHERE TARGET = 1) AS nb, count(*) FILTER (WHERE TARGET = 0) AS ng FROM f GROUP BY 1, 2),
r AS (SELECT *, coalesce(sum(ng) OVER (PARTITION BY variable ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS gb FROM c),
auc AS (SELECT variable, sum(nb) + sum(ng) AS n, sum(nb * (gb + ng / 2.0)) / nullif(sum(nb) * sum(ng), 0) AS auc FROM r GROUP BY variable),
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
names AS (SELECT unnest(['DAYS_CREDIT_MIN', 'DAYS_CREDIT_MAX', 'DAYS_CREDIT_MEAN', 'AMT_CREDIT_SUM_SUM', 'AMT_CREDIT_SUM_MEAN', 'AMT_CREDIT_SUM_MAX', 'AMT_CREDIT_SUM_DEBT_SUM', 'AMT_CREDIT_SUM_DEBT_MEAN', 'AMT_CREDIT_SUM_DEBT_MAX', 'PRV_AMT_ANNUITY_MIN', 'PRV_AMT_ANNUITY_MAX', 'PRV_AMT_ANNUITY_MEAN', 'PRV_AMT_APPLICATION_MIN', 'PRV_AMT_APPLICATION_MAX', 'PRV_AMT_APPLICATION_MEAN', 'PRV_AMT_CREDIT_MIN', 'PRV_AMT_CREDIT_MAX', 'PRV_AMT_CREDIT_MEAN', 'PRV_AMT_GOODS_PRICE_MIN', 'PRV_AMT_GOODS_PRICE_MAX', 'PRV_AMT_GOODS_PRICE_MEAN', 'PRV_DAYS_DECISION_MIN', 'PRV_DAYS_DECISION_MAX', 'PRV_DAYS_DECISION_MEAN', 'PRV_HOUR_APPR_PROCESS_START_MEAN', 'PRV_AMT_DOWN_PAYMENT_MEAN', 'PRV_SELLERPLACE_AREA_MEAN', 'PRV_CNT_PAYMENT_MEAN', 'PRV_DAYS_FIRST_DRAWING_MEAN', 'PRV_DAYS_FIRST_DUE_MEAN', 'PRV_DAYS_LAST_DUE_1ST_VERSION_MEAN', 'PRV_DAYS_LAST_DUE_MEAN', 'PRV_DAYS_TERMINATION_MEAN', 'PRV_NFLAG_INSURED_ON_APPROVAL_MEAN', 'PRV_INST_DAYS_DIFF_MAX_MEAN', 'PRV_INST_DAYS_DIFF_MEAN_MEAN', 'PRV_INST_DAYS_DIFF_SUM_MEAN', 'PRV_INST_AMT_DIFF_MAX_MEAN', 'PRV_INST_AMT_DIFF_MEAN_MEAN', 'PRV_INST_AMT_DIFF_SUM_MEAN', 'PRV_AMT_INSTALMENT_MAX_MEAN', 'PRV_AMT_INSTALMENT_MEAN_MEAN', 'PRV_AMT_INSTALMENT_SUM_MEAN', 'PRV_AMT_PAYMENT_MIN_MEAN', 'PRV_AMT_PAYMENT_MAX_MEAN', 'PRV_AMT_PAYMENT_MEAN_MEAN', 'PRV_AMT_PAYMENT_SUM_MEAN', 'PRV_MONTHS_BALANCE_MAX_MEAN', 'PRV_MONTHS_BALANCE_MEAN_MEAN', 'PRV_MONTHS_BALANCE_SIZE_MEAN', 'PRV_SK_DPD_MAX_X_MEAN', 'PRV_SK_DPD_MEAN_X_MEAN', 'PRV_SK_DPD_DEF_MAX_MEAN', 'PRV_SK_DPD_DEF_MEAN_MEAN', 'PRV_AMT_BALANCE_MAX_MEAN', 'PRV_AMT_BALANCE_MEAN_MEAN', 'PRV_AMT_BALANCE_SUM_MEAN', 'PRV_AMT_CREDIT_LIMIT_ACTUAL_MAX_MEAN', 'PRV_AMT_CREDIT_LIMIT_ACTUAL_MEAN_MEAN', 'PRV_SK_DPD_MAX_Y_MEAN', 'PRV_SK_DPD_MEAN_Y_MEAN']) AS variable)
SELECT names.variable, CAST(coalesce(auc.n, 0) AS BIGINT) AS n, auc.auc, iv.iv, abs(auc.auc - 0.5) AS predictive_power,
  CASE WHEN iv.iv IS NULL THEN 'Unknown' WHEN iv.iv < 0.02 THEN 'Useless' WHEN iv.iv < 0.1 THEN 'Weak'
       WHEN iv.iv < 0.3 THEN 'Medium' WHEN iv.iv < 0.5 THEN 'Strong' ELSE 'Suspicious (Too high)' END AS iv_interpretation
FROM names LEFT JOIN auc USING (variable) LEFT JOIN iv USING (variable)
