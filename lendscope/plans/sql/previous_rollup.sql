-- Per applicant: earlier applications with instalment, POS and card summaries of each loan averaged.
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
        LEFT JOIN card USING (SK_ID_PREV))
SELECT SK_ID_CURR,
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
FROM hub GROUP BY SK_ID_CURR
