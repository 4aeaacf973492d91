-- Whether each telemetry frame's spacecraft is configured in the version in effect at arrival.
SELECT seq, configured FROM (
WITH f AS (SELECT * FROM telemetry_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),
v AS (SELECT version, min(fetched_at) AS first_fetch FROM config_docs GROUP BY version),
fv AS (
  SELECT f.*, coalesce((SELECT max(v.version) FROM v WHERE v.first_fetch <= f.received_at),
                       (SELECT min(version) FROM v)) AS config_version
  FROM f
),
sl AS (
  SELECT version, from_json(json_extract(body, '$.data.list'),
                            '[{"spacecraftId":"VARCHAR","spaceIdentificationWord":"VARCHAR"}]') AS arr
  FROM config_docs WHERE endpoint = 'spacecraft_list' AND json_valid(body)
),
sw AS (SELECT version, upper(trim(unnest(arr).spaceIdentificationWord)) AS w FROM sl WHERE arr IS NOT NULL),
sc AS (SELECT DISTINCT version, ('0x' || w)::BIGINT AS spacecraft FROM sw WHERE regexp_full_match(w, '[0-9A-F]+') AND length(ltrim(w, '0')) <= 15)
SELECT seq, config_version,
       EXISTS (SELECT 1 FROM sc WHERE sc.version = fv.config_version AND sc.spacecraft = fv.head.spacecraft) AS configured
FROM fv
)
