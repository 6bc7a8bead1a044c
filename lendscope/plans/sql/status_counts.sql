-- Months per bureau credit and arrears status (repeat rows once).
SELECT SK_ID_BUREAU, STATUS, count(*) AS months
FROM (SELECT DISTINCT * FROM bureau_balance) WHERE STATUS IS NOT NULL GROUP BY SK_ID_BUREAU, STATUS
