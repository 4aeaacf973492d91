-- Every parameter of every frame with the limits of its spacecraft and exact code in the
-- configuration version in effect when the frame arrived.
WITH f AS (SELECT * FROM telemetry_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),
v AS (SELECT version, min(fetched_at) AS first_fetch FROM config_docs GROUP BY version),
fv AS (SELECT f.*, coalesce((SELECT max(v.version) FROM v WHERE v.first_fetch <= f.received_at),
                            (SELECT min(version) FROM v)) AS config_version FROM f),
p AS (SELECT seq, head, config_version, unnest(range(len(packages))) AS pkg, packages FROM fv WHERE packages IS NOT NULL),
q AS (SELECT seq, head, config_version, pkg, packages[pkg + 1].params AS params FROM p),
r AS (SELECT seq, head, config_version, pkg, unnest(range(len(params))) AS pos, params FROM q WHERE params IS NOT NULL),
x AS (SELECT seq, head.spacecraft AS spacecraft, config_version, CAST(pkg AS INT) AS pkg, CAST(pos AS INT) AS pos,
             params[pos + 1].code AS code FROM r),
sl AS (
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
        WHERE pc.copies = 1 AND pc.code IS NOT NULL)
SELECT x.seq, x.pkg, x.pos, x.code, lim.lower_limit, lim.upper_limit
FROM x LEFT JOIN lim ON lim.version = x.config_version AND lim.spacecraft = x.spacecraft AND lim.code = x.code
