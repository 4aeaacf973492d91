-- Limits added, removed or changed between consecutive configuration versions (nulls equal).
WITH sl AS (
  SELECT version, from_json(json_extract(body, '$.data.list'),
                            '[{"spacecraftId":"VARCHAR","spaceIdentificationWord":"VARCHAR"}]') AS arr
  FROM config_docs WHERE endpoint = 'spacecraft_list' AND json_valid(body) AND json_type(body, '$.data.list') = 'ARRAY'
),
se AS (SELECT version, unnest(range(len(arr))) AS i, arr FROM sl),
sw AS (SELECT version, i, arr[i + 1].spacecraftId AS spacecraft_id, upper(trim(arr[i + 1].spaceIdentificationWord)) AS w
       FROM se WHERE arr[i + 1] IS NOT NULL),
sc AS (SELECT version, ('0x' || w)::BIGINT AS spacecraft, spacecraft_id FROM sw WHERE regexp_full_match(w, '[0-9A-F]+') AND length(ltrim(w, '0')) <= 15
       QUALIFY row_number() OVER (PARTITION BY version, ('0x' || w)::BIGINT ORDER BY i DESC) = 1),
pl AS (
  SELECT doc_id, version, subject,
         from_json(json_extract(body, '$.data.list'),
                   '[{"paramCode":"VARCHAR","paramLowerLimit":"DOUBLE","paramUpperLimit":"DOUBLE"}]') AS arr
  FROM config_docs WHERE endpoint = 'parameter_list' AND json_valid(body) AND json_type(body, '$.data.list') = 'ARRAY'
),
pe AS (SELECT doc_id, version, subject, unnest(arr) AS e FROM pl),
pc AS (SELECT doc_id, version, subject, e.paramCode AS code, e.paramLowerLimit AS lower_limit,
              e.paramUpperLimit AS upper_limit, count(*) OVER (PARTITION BY doc_id, e.paramCode) AS copies
       FROM pe WHERE e IS NOT NULL),
lim AS (SELECT pc.version, sc.spacecraft, pc.code, pc.lower_limit, pc.upper_limit
        FROM pc JOIN sc ON sc.version = pc.version AND sc.spacecraft_id = pc.subject
        WHERE pc.copies = 1 AND pc.code IS NOT NULL),
vs AS (SELECT DISTINCT version FROM config_docs),
pairs AS (SELECT version, lag(version) OVER (ORDER BY version) AS prev FROM vs),
cur AS (SELECT p.version, l.spacecraft, l.code, l.lower_limit, l.upper_limit
        FROM pairs p JOIN lim l ON l.version = p.version WHERE p.prev IS NOT NULL),
old AS (SELECT p.version, l.spacecraft, l.code, l.lower_limit, l.upper_limit
        FROM pairs p JOIN lim l ON l.version = p.prev WHERE p.prev IS NOT NULL),
j AS (SELECT coalesce(cur.version, old.version) AS version, coalesce(cur.spacecraft, old.spacecraft) AS spacecraft,
             coalesce(cur.code, old.code) AS code,
             CASE WHEN old.code IS NULL THEN 'added' WHEN cur.code IS NULL THEN 'removed'
                  WHEN cur.lower_limit IS DISTINCT FROM old.lower_limit
                    OR cur.upper_limit IS DISTINCT FROM old.upper_limit THEN 'changed' END AS change
      FROM cur FULL OUTER JOIN old ON cur.version = old.version AND cur.spacecraft = old.spacecraft AND cur.code = old.code)
SELECT version, spacecraft, code, change FROM j WHERE change IS NOT NULL
