-- Key values on two or more rows, with the number of distinct whole rows among them.
SELECT 'application' AS table_name, SK_ID_CURR AS key_value, count(*) AS row_count, count(DISTINCT a) AS distinct_rows
FROM application a WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR HAVING count(*) >= 2
UNION ALL
SELECT 'previous_application', SK_ID_PREV, count(*), count(DISTINCT p) FROM previous_application p
WHERE SK_ID_PREV IS NOT NULL GROUP BY SK_ID_PREV HAVING count(*) >= 2
UNION ALL
SELECT 'bureau', SK_ID_BUREAU, count(*), count(DISTINCT b) FROM bureau b
WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU HAVING count(*) >= 2
UNION ALL
SELECT 'policy_documents', doc_id, count(*), count(DISTINCT d) FROM policy_documents d
WHERE doc_id IS NOT NULL GROUP BY doc_id HAVING count(*) >= 2
