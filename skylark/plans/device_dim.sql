-- Device code to station source address per configuration version; a name listed twice keeps its later entry.
WITH d AS (
  SELECT version, from_json(json_extract(body, '$.data'), '[{"name":"VARCHAR","id":"VARCHAR"}]') AS arr
  FROM config_docs WHERE endpoint = 'device_ids' AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
),
e AS (SELECT version, unnest(range(len(arr))) AS i, arr FROM d WHERE arr IS NOT NULL),
x AS (SELECT version, i, arr[i + 1].name AS name, upper(trim(arr[i + 1].id)) AS id FROM e)
SELECT version, name,
       CASE WHEN regexp_full_match(id, '[0-9A-F]+') AND length(ltrim(id, '0')) <= 15 THEN ('0x' || id)::BIGINT END AS source
FROM x WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY version, name ORDER BY i DESC) = 1
