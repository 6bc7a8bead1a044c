-- Uncapped, non-negative numeric columns with |skewness| above 2, chosen for log(1 + x).
WITH a AS (SELECT DISTINCT * FROM application),
f AS (SELECT * FROM (UNPIVOT (SELECT SK_ID_CURR, TARGET, CAST(COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE)) AS DOUBLE) FROM a) ON COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET)) INTO NAME variable VALUE value)
      WHERE value IS NOT NULL),
m AS (SELECT variable, count(*) AS n, avg(value) AS mu, min(value) AS lo FROM f GROUP BY variable),
mo AS (SELECT variable, any_value(lo) AS lo, avg(power(value - mu, 2)) AS m2, avg(power(value - mu, 3)) AS m3,
              avg(power(value - mu, 4)) AS m4 FROM f JOIN m USING (variable) GROUP BY variable),
k AS (SELECT variable, lo, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
             CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis FROM mo)
SELECT k.variable AS column_name, k.skewness, k.lo AS min_value, avg(ln(1 + f.value)) AS mean_log
FROM k JOIN f USING (variable) WHERE k.kurtosis <= 100 AND abs(k.skewness) > 2 AND k.lo >= 0
GROUP BY k.variable, k.skewness, k.lo
