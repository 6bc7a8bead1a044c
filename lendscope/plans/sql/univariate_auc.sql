-- Per numeric column: ROC AUC by pair counting (ties count half).
WITH a AS (SELECT DISTINCT * FROM application),
l AS (UNPIVOT (SELECT TARGET, CAST(COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER,
        FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS,
        NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE)) AS DOUBLE) FROM a)
      ON COLUMNS(* EXCLUDE (TARGET)) INTO NAME variable VALUE value),
c AS (SELECT variable, value, count(*) FILTER (WHERE TARGET = 1) AS nb, count(*) FILTER (WHERE TARGET = 0) AS ng
      FROM l WHERE value IS NOT NULL AND TARGET IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, coalesce(sum(ng) OVER (PARTITION BY variable ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS gb FROM c)
SELECT variable, CAST(sum(nb) AS BIGINT) AS n_bad, CAST(sum(ng) AS BIGINT) AS n_good,
       sum(nb * (gb + ng / 2.0)) / nullif(sum(nb) * sum(ng), 0) AS auc,
       abs(sum(nb * (gb + ng / 2.0)) / nullif(sum(nb) * sum(ng), 0) - 0.5) AS predictive_power
FROM r GROUP BY variable
