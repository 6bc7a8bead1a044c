-- Per revolving loan (all rows): balances, limits, days past due and status shares.
WITH n AS (SELECT SK_ID_PREV, count(*) AS rows_, max(AMT_BALANCE) AS AMT_BALANCE_MAX, avg(AMT_BALANCE) AS AMT_BALANCE_MEAN,
        coalesce(sum(AMT_BALANCE), 0.0) AS AMT_BALANCE_SUM, max(AMT_CREDIT_LIMIT_ACTUAL) AS AMT_CREDIT_LIMIT_ACTUAL_MAX,
        avg(AMT_CREDIT_LIMIT_ACTUAL) AS AMT_CREDIT_LIMIT_ACTUAL_MEAN, max(SK_DPD) AS SK_DPD_MAX, avg(SK_DPD) AS SK_DPD_MEAN
      FROM credit_card_balance GROUP BY SK_ID_PREV),
s AS (SELECT SK_ID_PREV, NAME_CONTRACT_STATUS AS k, count(*) AS c FROM credit_card_balance
      WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY 1, 2),
m AS (SELECT s.SK_ID_PREV, map_from_entries(list(struct_pack(k := s.k, v := s.c / n.rows_))) AS status_share
      FROM s JOIN n USING (SK_ID_PREV) GROUP BY s.SK_ID_PREV)
SELECT n.* EXCLUDE (rows_), coalesce(m.status_share, MAP {}) AS status_share FROM n LEFT JOIN m USING (SK_ID_PREV)
