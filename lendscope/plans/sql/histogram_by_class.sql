-- Thirty equal-width right-closed bins of EXT_SOURCE_2 per label over shared edges.
WITH a AS (SELECT DISTINCT SK_ID_CURR, TARGET, EXT_SOURCE_2 AS x FROM application),
c AS (SELECT * FROM a WHERE x IS NOT NULL AND TARGET IN (0, 1)),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM c),
k AS (SELECT c.TARGET, b.lo, b.hi, CASE WHEN b.hi = b.lo THEN 0
        ELSE least(greatest(CAST(ceil((c.x - b.lo) / ((b.hi - b.lo) / 30)) AS INTEGER) - 1, 0), 29) END AS bin FROM c, b)
SELECT TARGET, CAST(bin AS INTEGER) AS bin, any_value(lo) + bin * (any_value(hi) - any_value(lo)) / 30 AS lo,
       any_value(lo) + (bin + 1) * (any_value(hi) - any_value(lo)) / 30 AS hi, count(*) AS count
FROM k GROUP BY TARGET, bin
