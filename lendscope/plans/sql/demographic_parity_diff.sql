-- Per sensitive attribute: highest minus lowest group selection rate at p > 0.5.
WITH gm AS (
WITH s AS (SELECT SK_ID_CURR, arg_max_null(CASE WHEN isnan(probability) THEN NULL ELSE probability END, scored_at) AS p
           FROM score_snapshots WHERE model_version = 'v0.3.0' GROUP BY SK_ID_CURR),
b AS (SELECT a.*, s.p, s.p > 0.5 AS pred FROM (SELECT DISTINCT * FROM application) a JOIN s USING (SK_ID_CURR)
      WHERE s.p IS NOT NULL AND a.TARGET IS NOT NULL),
l AS (SELECT * FROM (UNPIVOT (SELECT TARGET, pred, CODE_GENDER, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE,
        NAME_INCOME_TYPE, ORGANIZATION_TYPE FROM b) ON CODE_GENDER, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE,
        NAME_INCOME_TYPE, ORGANIZATION_TYPE INTO NAME attribute VALUE group_value)),
g AS (SELECT attribute, group_value, false AS overall, count(*) AS n,
        count(*) FILTER (WHERE pred AND TARGET = 1) AS tp, count(*) FILTER (WHERE pred AND TARGET = 0) AS fp,
        count(*) FILTER (WHERE NOT pred AND TARGET = 0) AS tn, count(*) FILTER (WHERE NOT pred AND TARGET = 1) AS fn
      FROM l GROUP BY 1, 2
      UNION ALL
      SELECT attr, NULL, true, count(*), count(*) FILTER (WHERE pred AND TARGET = 1),
        count(*) FILTER (WHERE pred AND TARGET = 0), count(*) FILTER (WHERE NOT pred AND TARGET = 0),
        count(*) FILTER (WHERE NOT pred AND TARGET = 1)
      FROM b, (VALUES ('CODE_GENDER'), ('NAME_FAMILY_STATUS'), ('NAME_HOUSING_TYPE'), ('NAME_INCOME_TYPE'),
                      ('ORGANIZATION_TYPE')) v(attr) GROUP BY attr)
SELECT attribute, group_value, overall, n, (tp + tn) / n AS accuracy,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall, (tp + fp) / n AS selection_rate,
  CASE WHEN tp + fn > 0 THEN fn / (tp + fn) ELSE 0.0 END AS false_negative_rate,
  CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0.0 END AS fpr
FROM g
)
SELECT attribute, CAST(count(*) AS INTEGER) AS groups, max(selection_rate) - min(selection_rate) AS parity_diff
FROM gm WHERE NOT overall GROUP BY attribute
