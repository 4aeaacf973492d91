-- Station packets to frames: protocol 1 little-endian, 2 big-endian; rejects for other
-- protocols, packets shorter than the header, and spacecraft not listed under the header's
-- mission in the configuration version in effect at arrival.
WITH f AS (SELECT * FROM inbound_packets QUALIFY row_number() OVER (PARTITION BY seq) = 1),
v AS (SELECT version, min(fetched_at) AS first_fetch FROM config_docs GROUP BY version),
fv AS (
  SELECT f.*, coalesce((SELECT max(v.version) FROM v WHERE v.first_fetch <= f.received_at),
                       (SELECT min(version) FROM v)) AS config_version
  FROM f
),
md AS (
  SELECT version, body FROM config_docs
  WHERE endpoint = 'missions' AND json_valid(body) AND json_type(body, '$.data') = 'OBJECT'
),
mk AS (SELECT version, body, unnest(json_keys(body, '$.data')) AS k FROM md),
mm AS (SELECT version, k, from_json(json_extract(body, '$.data."' || k || '"'),
                                    '[{"spaceIdentificationWord":"VARCHAR"}]') AS arr FROM mk),
me AS (SELECT version, k, unnest(arr) AS w FROM mm WHERE arr IS NOT NULL),
ms AS (SELECT version, upper(trim(k)) AS mh, upper(trim(w.spaceIdentificationWord)) AS sh FROM me),
pairs AS (SELECT DISTINCT version, ('0x' || mh)::BIGINT AS mission, ('0x' || sh)::BIGINT AS spacecraft
          FROM ms WHERE regexp_full_match(mh, '[0-9A-F]+') AND length(ltrim(mh, '0')) <= 15 AND regexp_full_match(sh, '[0-9A-F]+') AND length(ltrim(sh, '0')) <= 15),
d AS (
  SELECT seq, config_version, data_protocol, value, hex(value) AS h,
         data_protocol IN (1, 2) AND octet_length(value) >= 26 AS readable
  FROM fv
),
x AS (
  SELECT seq, config_version, data_protocol, value, readable,
         CASE WHEN readable THEN CAST(CASE WHEN data_protocol = 1 THEN ('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::UBIGINT ELSE ('0x' || substr(h, 1, 8))::UBIGINT END AS BIGINT) END AS mission,
         CASE WHEN readable THEN CAST(CASE WHEN data_protocol = 1 THEN ('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2))::UBIGINT ELSE ('0x' || substr(h, 9, 8))::UBIGINT END AS BIGINT) END AS spacecraft,
         CASE WHEN readable THEN CAST(CASE WHEN data_protocol = 1 THEN ('0x' || substr(h, 19, 2) || substr(h, 17, 2))::UBIGINT ELSE ('0x' || substr(h, 17, 4))::UBIGINT END AS BIGINT) END AS source,
         CASE WHEN readable THEN CAST(CASE WHEN data_protocol = 1 THEN ('0x' || substr(h, 23, 2) || substr(h, 21, 2))::UBIGINT ELSE ('0x' || substr(h, 21, 4))::UBIGINT END AS BIGINT) END AS destination,
         CASE WHEN readable THEN CAST(CASE WHEN data_protocol = 1 THEN ('0x' || substr(h, 31, 2) || substr(h, 29, 2) || substr(h, 27, 2) || substr(h, 25, 2))::UBIGINT ELSE ('0x' || substr(h, 25, 8))::UBIGINT END AS BIGINT) END AS type,
         CASE WHEN readable THEN CAST(('0x' || substr(h, 33, 2))::UBIGINT AS INT) END AS flag,
         CASE WHEN readable THEN CAST(('0x' || substr(h, 35, 2))::UBIGINT AS INT) END AS transfer_type,
         CASE WHEN readable THEN CAST(CASE WHEN data_protocol = 1 THEN
         (CASE WHEN ('0x' || substr(h, 51, 2) || substr(h, 49, 2) || substr(h, 47, 2) || substr(h, 45, 2) || substr(h, 43, 2) || substr(h, 41, 2) || substr(h, 39, 2) || substr(h, 37, 2))::UBIGINT >= 9223372036854775808 THEN ('0x' || substr(h, 51, 2) || substr(h, 49, 2) || substr(h, 47, 2) || substr(h, 45, 2) || substr(h, 43, 2) || substr(h, 41, 2) || substr(h, 39, 2) || substr(h, 37, 2))::UBIGINT::HUGEINT - 18446744073709551616 ELSE ('0x' || substr(h, 51, 2) || substr(h, 49, 2) || substr(h, 47, 2) || substr(h, 45, 2) || substr(h, 43, 2) || substr(h, 41, 2) || substr(h, 39, 2) || substr(h, 37, 2))::UBIGINT::HUGEINT END)
       ELSE (CASE WHEN ('0x' || substr(h, 37, 16))::UBIGINT >= 9223372036854775808 THEN ('0x' || substr(h, 37, 16))::UBIGINT::HUGEINT - 18446744073709551616 ELSE ('0x' || substr(h, 37, 16))::UBIGINT::HUGEINT END) END AS BIGINT) END AS time_ms
  FROM d
),
r AS (
  SELECT x.*,
         CASE WHEN data_protocol IS NULL OR data_protocol NOT IN (1, 2) THEN 'protocol'
              WHEN coalesce(octet_length(value), 0) < 26 THEN 'short'
              WHEN NOT EXISTS (SELECT 1 FROM pairs p WHERE p.version = x.config_version
                                 AND p.mission = x.mission AND p.spacecraft = x.spacecraft) THEN 'mission'
         END AS reject_reason
  FROM x
)
SELECT seq, reject_reason,
       CASE WHEN reject_reason IS NULL THEN mission END AS mission,
       CASE WHEN reject_reason IS NULL THEN spacecraft END AS head_spacecraft,
       CASE WHEN reject_reason IS NULL THEN source END AS head_source,
       CASE WHEN reject_reason IS NULL THEN destination END AS head_destination,
       CASE WHEN reject_reason IS NULL THEN type END AS head_type,
       CASE WHEN reject_reason IS NULL THEN flag END AS head_flag,
       CASE WHEN reject_reason IS NULL THEN transfer_type END AS head_transfer_type,
       CASE WHEN reject_reason IS NULL THEN make_timestamp(time_ms * 1000) END AS head_time,
       CASE WHEN reject_reason IS NULL THEN value[27:] END AS body
FROM r
