-- Per cash or consumer loan (repeat rows once): months, days past due and status shares.
WITH r AS (SELECT DISTINCT * FROM pos_cash_balance),
n AS (SELECT SK_ID_PREV, count(*) AS rows_, max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX, avg(MONTHS_BALANCE) AS MONTHS_BALANCE_MEAN,
        count(*) AS MONTHS_BALANCE_SIZE, max(SK_DPD) AS SK_DPD_MAX, avg(SK_DPD) AS SK_DPD_MEAN,
        max(SK_DPD_DEF) AS SK_DPD_DEF_MAX, avg(SK_DPD_DEF) AS SK_DPD_DEF_MEAN FROM r GROUP BY SK_ID_PREV),
s AS (SELECT SK_ID_PREV, NAME_CONTRACT_STATUS AS k, count(*) AS c FROM r WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY 1, 2),
m AS (SELECT s.SK_ID_PREV, map_from_entries(list(struct_pack(k := s.k, v := s.c / n.rows_))) AS status_share
      FROM s JOIN n USING (SK_ID_PREV) GROUP BY s.SK_ID_PREV)
SELECT n.* EXCLUDE (rows_), coalesce(m.status_share, MAP {}) AS status_share FROM n LEFT JOIN m USING (SK_ID_PREV)
