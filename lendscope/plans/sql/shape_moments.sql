-- Population and bias-corrected skewness and excess kurtosis from central moments.
WITH a AS (SELECT DISTINCT * FROM application),
f AS (SELECT * FROM (UNPIVOT (SELECT SK_ID_CURR, TARGET, CAST(COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE)) AS DOUBLE) FROM a) ON COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET)) INTO NAME variable VALUE value)
      WHERE value IS NOT NULL AND TARGET IS NOT NULL),
m AS (SELECT variable, count(*) AS n, avg(value) AS mu FROM f GROUP BY variable),
c AS (SELECT variable, any_value(n) AS n, avg(power(value - mu, 2)) AS m2, avg(power(value - mu, 3)) AS m3,
             avg(power(value - mu, 4)) AS m4 FROM f JOIN m USING (variable) GROUP BY variable),
s AS (SELECT variable, n, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
             CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis FROM c)
SELECT variable, n, skewness, kurtosis,
       CASE WHEN n > 2 THEN skewness * sqrt(n * (n - 1.0)) / (n - 2) END AS skewness_corrected,
       CASE WHEN n > 3 THEN ((n + 1) * kurtosis + 6) * (n - 1.0) / ((n - 2) * (n - 3)) END AS kurtosis_corrected
FROM s
