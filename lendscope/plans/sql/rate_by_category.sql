-- Default percent per exact value of every string applicant column, beside the overall rate.
WITH a AS (SELECT DISTINCT * FROM application),
l AS (UNPIVOT (SELECT TARGET, COLUMNS(lambda c: c IN ('NAME_CONTRACT_TYPE', 'CODE_GENDER', 'FLAG_OWN_CAR', 'FLAG_OWN_REALTY',
        'NAME_TYPE_SUITE', 'NAME_INCOME_TYPE', 'NAME_EDUCATION_TYPE', 'NAME_FAMILY_STATUS', 'NAME_HOUSING_TYPE',
        'OCCUPATION_TYPE', 'WEEKDAY_APPR_PROCESS_START', 'ORGANIZATION_TYPE')) FROM a)
      ON COLUMNS(* EXCLUDE (TARGET)) INTO NAME variable VALUE category)
SELECT variable, category, count(*) AS applicants, 100.0 * avg(TARGET) AS default_pct,
       (SELECT 100.0 * avg(TARGET) FROM a) AS global_pct
FROM l WHERE category IS NOT NULL GROUP BY variable, category
