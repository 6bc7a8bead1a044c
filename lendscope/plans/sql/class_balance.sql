-- Applicant count, class counts, default rate and positive-class weight.
WITH a AS (SELECT DISTINCT SK_ID_CURR, TARGET FROM application)
SELECT count(*) AS applicants, count(*) FILTER (WHERE TARGET = 0) AS good,
       count(*) FILTER (WHERE TARGET = 1) AS bad,
       (count(*) FILTER (WHERE TARGET = 1)) / nullif(count(*) FILTER (WHERE TARGET IN (0, 1)), 0) AS default_rate,
       (count(*) FILTER (WHERE TARGET = 0)) / nullif(count(*) FILTER (WHERE TARGET = 1), 0) AS pos_weight
FROM a
