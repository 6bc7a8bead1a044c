-- EXT_SOURCE_3 of each applicant in right-closed decile bins, repeated edges merged.
WITH a AS (SELECT DISTINCT SK_ID_CURR, EXT_SOURCE_3 FROM application),
e AS (SELECT list_sort(list_distinct(quantile_cont(EXT_SOURCE_3, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges FROM a),
b AS (SELECT a.*, e.edges, CASE WHEN EXT_SOURCE_3 IS NULL THEN NULL
        ELSE len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < EXT_SOURCE_3)) END AS bin FROM a, e)
SELECT SK_ID_CURR, EXT_SOURCE_3, CAST(bin AS INTEGER) AS bin, edges[bin + 1] AS lo,
       coalesce(edges[bin + 2], edges[bin + 1]) AS hi
FROM b
