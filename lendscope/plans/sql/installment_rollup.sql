-- Per previous loan: lateness, shortfall, instalment and payment summaries (repeat rows once).
WITH r AS (SELECT DISTINCT * FROM installments_payments),
d AS (SELECT SK_ID_PREV, AMT_INSTALMENT, AMT_PAYMENT,
             DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS dd, AMT_INSTALMENT - AMT_PAYMENT AS ad FROM r)
SELECT SK_ID_PREV,
  max(dd) AS INST_DAYS_DIFF_MAX, avg(dd) AS INST_DAYS_DIFF_MEAN, coalesce(sum(dd), 0.0) AS INST_DAYS_DIFF_SUM,
  max(ad) AS INST_AMT_DIFF_MAX, avg(ad) AS INST_AMT_DIFF_MEAN, coalesce(sum(ad), 0.0) AS INST_AMT_DIFF_SUM,
  max(AMT_INSTALMENT) AS AMT_INSTALMENT_MAX, avg(AMT_INSTALMENT) AS AMT_INSTALMENT_MEAN,
  coalesce(sum(AMT_INSTALMENT), 0.0) AS AMT_INSTALMENT_SUM,
  min(AMT_PAYMENT) AS AMT_PAYMENT_MIN, max(AMT_PAYMENT) AS AMT_PAYMENT_MAX,
  avg(AMT_PAYMENT) AS AMT_PAYMENT_MEAN, coalesce(sum(AMT_PAYMENT), 0.0) AS AMT_PAYMENT_SUM
FROM d GROUP BY SK_ID_PREV
