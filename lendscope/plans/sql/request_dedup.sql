-- One row per request id: first and last arrival, distinct arrivals, copies and first-arrival lag.
SELECT request_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT received_at) AS arrivals, count(*) AS copies,
       (epoch_us(min(received_at)) - epoch_us(arg_min(event_time, received_at))) / 1e6 AS lag_seconds
FROM appraisal_requests GROUP BY request_id
