-- Current version of each policy, whether it has text, and its number of section headings.
WITH c AS (SELECT policy_code, arg_max(doc_id, (version, doc_id)) AS doc_id FROM policy_documents GROUP BY policy_code)
SELECT d.policy_code, d.doc_id, d.version, d.title, d.lang,
  d.body IS NOT NULL AND regexp_replace(d.body, '\s', '', 'g') <> '' AS has_text,
  CAST(coalesce(len(list_filter(string_split(d.body, chr(10)), lambda l: regexp_matches(trim(l, ' ' || chr(9) || chr(13) || chr(11) || chr(12)), '^SECTION [0-9]+:'))), 0) AS INTEGER) AS sections
FROM policy_documents d JOIN c USING (policy_code, doc_id)
