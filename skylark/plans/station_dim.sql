-- Stations per version: hexadecimal address, name, and the data protocol (as text) of the last
-- send entry whose four fields are all non-blank; a station listed twice keeps its later entry.
WITH d AS (
  SELECT version,
         from_json(json_extract(body, '$.data'),
                   '[{"addressCode":"VARCHAR","nodeName":"VARCHAR","addressIps":[{"send":{"protocol":"VARCHAR","dataProtocol":"VARCHAR","localPort":"VARCHAR","remotePort":"VARCHAR"}}]}]') AS arr
  FROM config_docs WHERE endpoint = 'stations' AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
),
e AS (SELECT version, unnest(range(len(arr))) AS i, arr FROM d),
s AS (SELECT version, i, upper(trim(arr[i + 1].addressCode)) AS ac, arr[i + 1].nodeName AS name,
             arr[i + 1].addressIps AS ips
      FROM e WHERE arr[i + 1] IS NOT NULL),
c AS (SELECT version, i, ac, name,
             list_filter(ips, lambda x: x.send IS NOT NULL
                 AND NOT (x.send.protocol IS NULL OR regexp_full_match(x.send.protocol, '\s*'))
                 AND NOT (x.send.dataProtocol IS NULL OR regexp_full_match(x.send.dataProtocol, '\s*'))
                 AND NOT (x.send.localPort IS NULL OR regexp_full_match(x.send.localPort, '\s*'))
                 AND NOT (x.send.remotePort IS NULL OR regexp_full_match(x.send.remotePort, '\s*'))) AS ok
      FROM s)
SELECT version, ('0x' || ac)::BIGINT AS address, name,
       CASE WHEN len(ok) > 0 THEN ok[len(ok)].send.dataProtocol END AS data_protocol
FROM c WHERE regexp_full_match(ac, '[0-9A-F]+') AND length(ltrim(ac, '0')) <= 15
QUALIFY row_number() OVER (PARTITION BY version, ('0x' || ac)::BIGINT ORDER BY i DESC) = 1
