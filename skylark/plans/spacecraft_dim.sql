-- Configured spacecraft per version; has_parameters when that version has a parameter
-- list reply for the spacecraft id whose list is an array.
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
hp AS (SELECT DISTINCT version, subject FROM config_docs
       WHERE endpoint = 'parameter_list' AND json_valid(body) AND json_type(body, '$.data.list') = 'ARRAY')
SELECT sc.version, sc.spacecraft, sc.spacecraft_id,
       EXISTS (SELECT 1 FROM hp WHERE hp.version = sc.version AND hp.subject = sc.spacecraft_id) AS has_parameters
FROM sc
