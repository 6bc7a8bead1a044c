-- Count, mean, sample std, min, interpolated quartiles and max per numeric column.
WITH a AS (SELECT DISTINCT * FROM application),
l AS (UNPIVOT (SELECT CAST(COLUMNS(* EXCLUDE (SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER,
        FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS,
        NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE)) AS DOUBLE) FROM a)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM l GROUP BY column_name
