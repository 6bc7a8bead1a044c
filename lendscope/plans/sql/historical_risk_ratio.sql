-- Riskiest over safest default rate among groups of 100 or more with a positive rate.
WITH a AS (SELECT DISTINCT * FROM application),
b AS (SELECT min(DAYS_BIRTH / -365.25) AS lo, max(DAYS_BIRTH / -365.25) AS hi FROM a),
x AS (SELECT a.*, CASE WHEN DAYS_BIRTH IS NULL THEN NULL WHEN hi = lo THEN 0 ELSE
        (CASE WHEN DAYS_BIRTH / -365.25 > lo + (hi - lo) / 5 * 1 THEN 1 ELSE 0 END) + (CASE WHEN DAYS_BIRTH / -365.25 > lo + (hi - lo) / 5 * 2 THEN 1 ELSE 0 END)
      + (CASE WHEN DAYS_BIRTH / -365.25 > lo + (hi - lo) / 5 * 3 THEN 1 ELSE 0 END) + (CASE WHEN DAYS_BIRTH / -365.25 > lo + (hi - lo) / 5 * 4 THEN 1 ELSE 0 END)
      END AS age_band FROM a, b),
l AS (UNPIVOT (SELECT TARGET, CAST(CODE_GENDER AS VARCHAR) AS CODE_GENDER, CAST(NAME_FAMILY_STATUS AS VARCHAR) AS NAME_FAMILY_STATUS,
        CAST(NAME_EDUCATION_TYPE AS VARCHAR) AS NAME_EDUCATION_TYPE, CAST(NAME_INCOME_TYPE AS VARCHAR) AS NAME_INCOME_TYPE,
        CAST(REGION_RATING_CLIENT_W_CITY AS VARCHAR) AS REGION_RATING_CLIENT_W_CITY, CAST(age_band AS VARCHAR) AS age_band FROM x)
      ON COLUMNS(* EXCLUDE (TARGET)) INTO NAME attribute VALUE group_value),
r AS (SELECT attribute, group_value, count(*) AS n, avg(TARGET) AS rate FROM l WHERE group_value IS NOT NULL GROUP BY 1, 2),
q AS (SELECT attribute, CAST(count(*) AS INTEGER) AS qualifying_groups, max(rate) / min(rate) AS ratio
      FROM r WHERE n >= 100 AND rate > 0 GROUP BY attribute),
names AS (SELECT unnest(['CODE_GENDER', 'NAME_FAMILY_STATUS', 'NAME_EDUCATION_TYPE', 'NAME_INCOME_TYPE',
                         'REGION_RATING_CLIENT_W_CITY', 'age_band']) AS attribute)
SELECT names.attribute, coalesce(q.qualifying_groups, 0) AS qualifying_groups, coalesce(q.ratio, 1.0) AS risk_ratio
FROM names LEFT JOIN q USING (attribute)
