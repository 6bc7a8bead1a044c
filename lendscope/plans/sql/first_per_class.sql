-- Lowest applicant id per label value, with two fields as stored.
SELECT TARGET, arg_min(SK_ID_CURR, SK_ID_CURR) AS SK_ID_CURR, arg_min(AMT_INCOME_TOTAL, SK_ID_CURR) AS AMT_INCOME_TOTAL,
       arg_min(EXT_SOURCE_2, SK_ID_CURR) AS EXT_SOURCE_2
FROM (SELECT DISTINCT * FROM application) WHERE TARGET IS NOT NULL GROUP BY TARGET
