-- Age in years cut into five equal-width right-closed bands between youngest and oldest.
WITH a AS (SELECT DISTINCT SK_ID_CURR, DAYS_BIRTH / -365.25 AS age FROM application),
b AS (SELECT min(age) AS lo, max(age) AS hi FROM a)
SELECT SK_ID_CURR, age,
  CAST(CASE WHEN age IS NULL THEN NULL WHEN hi = lo THEN 0 ELSE
    (CASE WHEN age > lo + (hi - lo) / 5 * 1 THEN 1 ELSE 0 END) + (CASE WHEN age > lo + (hi - lo) / 5 * 2 THEN 1 ELSE 0 END)
  + (CASE WHEN age > lo + (hi - lo) / 5 * 3 THEN 1 ELSE 0 END) + (CASE WHEN age > lo + (hi - lo) / 5 * 4 THEN 1 ELSE 0 END)
  END AS INTEGER) AS age_band
FROM a, b
