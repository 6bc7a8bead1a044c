-- Months of all bureau credits of an applicant, by status.
WITH people AS (SELECT DISTINCT SK_ID_CURR FROM application),
credits AS (SELECT DISTINCT SK_ID_CURR, SK_ID_BUREAU FROM bureau),
m AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance),
rows AS (SELECT p.SK_ID_CURR, c.SK_ID_BUREAU, m.SK_ID_BUREAU AS with_months, m.MONTHS_BALANCE, m.STATUS
         FROM people p LEFT JOIN credits c USING (SK_ID_CURR) LEFT JOIN m ON m.SK_ID_BUREAU = c.SK_ID_BUREAU),
maps AS (SELECT SK_ID_CURR, map_from_entries(list((STATUS, n))) AS status_months
         FROM (SELECT SK_ID_CURR, STATUS, count(*) AS n FROM rows WHERE STATUS IS NOT NULL GROUP BY ALL) GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR, count(DISTINCT SK_ID_BUREAU) AS credits, count(DISTINCT with_months) AS credits_with_months,
  count(MONTHS_BALANCE) AS months, min(MONTHS_BALANCE) AS oldest_month, max(MONTHS_BALANCE) AS latest_month,
  coalesce(any_value(status_months), MAP {}) AS status_months,
  count(*) FILTER (STATUS IN ('1', '2', '3', '4', '5')) / nullif(count(*) FILTER (STATUS <> 'X'), 0) AS arrears_share
FROM rows LEFT JOIN maps USING (SK_ID_CURR) GROUP BY SK_ID_CURR
