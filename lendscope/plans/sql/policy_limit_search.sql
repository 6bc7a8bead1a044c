-- Every pair of score limits priced on every labelled applicant.
WITH s AS (SELECT SK_ID_CURR, arg_max_null(CASE WHEN isnan(probability) THEN NULL ELSE probability END, scored_at) AS p
           FROM score_snapshots WHERE model_version = 'v0.3.0' GROUP BY SK_ID_CURR),
b AS (SELECT a.SK_ID_CURR, a.TARGET, s.p FROM (SELECT DISTINCT SK_ID_CURR, TARGET FROM application) a
      JOIN s USING (SK_ID_CURR) WHERE s.p IS NOT NULL AND a.TARGET IS NOT NULL),
q AS (SELECT quantile_cont(p, 0.33) AS q1, quantile_cont(p, 0.66) AS q2 FROM b),
seg AS (SELECT TARGET, (1.0 - p) * 1000 AS score,
          CASE WHEN p <= q1 THEN 'low_risk' WHEN p <= q2 THEN 'medium_risk' ELSE 'high_risk' END AS risk_segment FROM b, q),
book AS (SELECT * FROM seg UNION ALL SELECT TARGET, score, 'all' FROM seg),
now(risk_segment, a, d) AS (VALUES ('low_risk', 650, 350), ('medium_risk', 700, 400), ('high_risk', 750, 450), ('all', 700, 400)),
pairs AS (SELECT risk_segment, now.a, now.d, x.l::INT AS approve_limit, y.l::INT AS decline_limit
          FROM now, range(0, 1001, 50) x(l), range(0, 1001, 50) y(l) WHERE y.l <= x.l),
v AS (SELECT p.*, TARGET, CASE WHEN score > approve_limit THEN 'A' WHEN score >= decline_limit THEN 'R' WHEN score IS NOT NULL THEN 'D' END AS verdict
      FROM pairs p LEFT JOIN book USING (risk_segment)),
t AS (SELECT risk_segment, a, d, approve_limit, decline_limit, count(*) FILTER (verdict = 'A') AS approvals,
        count(*) FILTER (verdict = 'R') AS reviews, count(*) FILTER (verdict = 'D') AS declines,
        coalesce(sum(CASE verdict WHEN 'A' THEN CASE WHEN TARGET = 1 THEN -10000.0 ELSE 2000.0 END
                     WHEN 'R' THEN CASE WHEN TARGET = 1 THEN -200.0 ELSE 1800.0 END
                     WHEN 'D' THEN CASE WHEN TARGET = 1 THEN 0.0 ELSE -500.0 END END), 0)::DOUBLE AS total_profit FROM v GROUP BY ALL),
today AS (SELECT risk_segment, reviews AS most FROM t WHERE approve_limit = a AND decline_limit = d),
best AS (SELECT risk_segment, approve_limit, decline_limit FROM t JOIN today USING (risk_segment) WHERE reviews <= most
         QUALIFY row_number() OVER (PARTITION BY risk_segment ORDER BY total_profit DESC, approve_limit DESC, decline_limit DESC) = 1)
SELECT t.risk_segment, t.approve_limit, t.decline_limit, approvals, reviews, declines, total_profit, b.risk_segment IS NOT NULL AS best
FROM t LEFT JOIN best b ON b.risk_segment = t.risk_segment AND b.approve_limit = t.approve_limit AND b.decline_limit = t.decline_limit
