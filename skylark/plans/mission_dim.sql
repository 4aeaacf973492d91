-- Mission-to-spacecraft pairs per configuration version, both read as hexadecimal.
WITH d AS (
  SELECT version, body FROM config_docs
  WHERE endpoint = 'missions' AND json_valid(body) AND json_type(body, '$.data') = 'OBJECT'
),
k AS (SELECT version, body, unnest(json_keys(body, '$.data')) AS mk FROM d),
m AS (SELECT version, mk,
             from_json(json_extract(body, '$.data."' || mk || '"'), '[{"spaceIdentificationWord":"VARCHAR"}]') AS arr
      FROM k),
e AS (SELECT version, mk, unnest(arr) AS w FROM m WHERE arr IS NOT NULL),
s AS (SELECT version, upper(trim(mk)) AS mh, upper(trim(w.spaceIdentificationWord)) AS sh FROM e)
SELECT DISTINCT version,
       CASE WHEN regexp_full_match(mh, '[0-9A-F]+') AND length(ltrim(mh, '0')) <= 15 THEN ('0x' || mh)::BIGINT END AS mission,
       CASE WHEN regexp_full_match(sh, '[0-9A-F]+') AND length(ltrim(sh, '0')) <= 15 THEN ('0x' || sh)::BIGINT END AS spacecraft
FROM s
WHERE regexp_full_match(mh, '[0-9A-F]+') AND length(ltrim(mh, '0')) <= 15 AND regexp_full_match(sh, '[0-9A-F]+') AND length(ltrim(sh, '0')) <= 15
