-- MD5 of the decimal id as a 128-bit integer: bucket = h mod 100, B when h is even.
WITH a AS (SELECT DISTINCT SK_ID_CURR FROM application),
h AS (SELECT SK_ID_CURR, md5(CAST(SK_ID_CURR AS VARCHAR)) AS hx FROM a),
l AS (SELECT SK_ID_CURR, hx,
        CAST(('0x' || substr(hx, 1, 8)) AS BIGINT) AS l1, CAST(('0x' || substr(hx, 9, 8)) AS BIGINT) AS l2,
        CAST(('0x' || substr(hx, 17, 8)) AS BIGINT) AS l3, CAST(('0x' || substr(hx, 25, 8)) AS BIGINT) AS l4 FROM h)
SELECT SK_ID_CURR, CAST((36 * l1 + 16 * l2 + 96 * l3 + l4) % 100 AS INTEGER) AS bucket,
       CASE WHEN l4 % 2 = 0 THEN 'B' ELSE 'A' END AS strategy
FROM l
