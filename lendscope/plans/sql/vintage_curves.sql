-- Loans at risk and turning 30 days late, by year of the loan and month of its age.
WITH loans AS (SELECT DISTINCT SK_ID_PREV, floor(-DAYS_DECISION / 365.25)::INT AS vintage, floor(DAYS_DECISION / 30.4375)::INT AS start
               FROM previous_application WHERE DAYS_DECISION IS NOT NULL),
s AS (SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM pos_cash_balance UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance),
m AS (SELECT SK_ID_PREV, vintage, MONTHS_BALANCE - start AS month, SK_DPD FROM s JOIN loans USING (SK_ID_PREV) WHERE MONTHS_BALANCE - start >= 0),
spans AS (SELECT SK_ID_PREV, vintage, min(month) AS first, max(month) AS last, min(month) FILTER (SK_DPD >= 30) AS turned FROM m GROUP BY ALL),
ages AS (SELECT range::INT AS month FROM range(0, 2000)),
c AS (SELECT vintage, month, count(*) AS at_risk, count(*) FILTER (month = turned) AS turned_late
      FROM spans JOIN ages ON month BETWEEN first AND last AND month <= coalesce(turned, month) GROUP BY ALL)
SELECT *, 1 - product(1 - turned_late / at_risk) OVER (PARTITION BY vintage ORDER BY month) AS late_share FROM c
