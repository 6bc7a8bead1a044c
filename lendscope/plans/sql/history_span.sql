-- Per bureau credit: months of balance history (repeat rows once), latest and oldest month.
SELECT SK_ID_BUREAU, count(MONTHS_BALANCE) AS bb_MONTHS_COUNT,
       max(MONTHS_BALANCE) AS bb_MONTHS_MAX, min(MONTHS_BALANCE) AS bb_MONTHS_MIN
FROM (SELECT DISTINCT * FROM bureau_balance) GROUP BY SK_ID_BUREAU
