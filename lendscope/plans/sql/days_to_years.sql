-- Age and employment length in years; the not-employed day value is null.
SELECT DISTINCT SK_ID_CURR, DAYS_BIRTH / -365.25 AS YEARS_BIRTH,
       CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED / -365.25 END AS YEARS_EMPLOYED
FROM application
