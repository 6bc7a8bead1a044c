-- Moves between the statuses of neighbouring months of a bureau credit.
WITH m AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance),
t AS (SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS transitions
      FROM m a JOIN m b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1 GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_status) AS rate FROM t
