-- Cumulative latency buckets over distinct arrivals with a reply, with sum and count.
WITH r AS (SELECT DISTINCT request_id, received_at, completed_at FROM appraisal_requests WHERE completed_at IS NOT NULL),
d AS (SELECT (epoch_us(completed_at) - epoch_us(received_at)) / 1e6 AS s FROM r),
b AS (SELECT * FROM (VALUES ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05), ('0.075', 0.075),
        ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5), ('0.75', 0.75), ('1', 1.0), ('2.5', 2.5), ('5', 5.0),
        ('7.5', 7.5), ('10', 10.0), ('+Inf', 'inf'::DOUBLE)) v(le, ub))
SELECT le, (SELECT count(*) FROM d WHERE s <= ub) AS bucket_count, (SELECT coalesce(sum(s), 0.0) FROM d) AS sum_seconds,
       (SELECT count(*) FROM d) AS observations
FROM b
