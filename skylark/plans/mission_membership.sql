-- Whether each readable inbound packet's spacecraft is listed under the mission in its header,
-- in the configuration version in effect at arrival.
WITH f AS (SELECT * FROM inbound_packets QUALIFY row_number() OVER (PARTITION BY seq) = 1),
v AS (SELECT version, min(fetched_at) AS first_fetch FROM config_docs GROUP BY version),
fv AS (SELECT f.*, coalesce((SELECT max(v.version) FROM v WHERE v.first_fetch <= f.received_at),
                            (SELECT min(version) FROM v)) AS config_version FROM f),
md AS (SELECT version, body FROM config_docs
       WHERE endpoint = 'missions' AND json_valid(body) AND json_type(body, '$.data') = 'OBJECT'),
mk AS (SELECT version, body, unnest(json_keys(body, '$.data')) AS k FROM md),
mm AS (SELECT version, k, from_json(json_extract(body, '$.data."' || k || '"'),
                                    '[{"spaceIdentificationWord":"VARCHAR"}]') AS arr FROM mk),
me AS (SELECT version, k, unnest(arr) AS w FROM mm WHERE arr IS NOT NULL),
ms AS (SELECT version, upper(trim(k)) AS mh, upper(trim(w.spaceIdentificationWord)) AS sh FROM me),
pairs AS (SELECT DISTINCT version, ('0x' || mh)::BIGINT AS mission, ('0x' || sh)::BIGINT AS spacecraft
          FROM ms WHERE regexp_full_match(mh, '[0-9A-F]+') AND length(ltrim(mh, '0')) <= 15 AND regexp_full_match(sh, '[0-9A-F]+') AND length(ltrim(sh, '0')) <= 15),
d AS (SELECT seq, config_version, data_protocol, hex(value) AS h FROM fv
      WHERE data_protocol IN (1, 2) AND octet_length(value) >= 26),
x AS (SELECT seq, config_version, CAST(CASE WHEN data_protocol = 1 THEN ('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::UBIGINT ELSE ('0x' || substr(h, 1, 8))::UBIGINT END AS BIGINT) AS mission, CAST(CASE WHEN data_protocol = 1 THEN ('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2))::UBIGINT ELSE ('0x' || substr(h, 9, 8))::UBIGINT END AS BIGINT) AS spacecraft FROM d)
SELECT seq, EXISTS (SELECT 1 FROM pairs p WHERE p.version = x.config_version AND p.mission = x.mission
                    AND p.spacecraft = x.spacecraft) AS member
FROM x
