-- Calibrated value of every parameter of processed telemetry frames: valid payload type,
-- spacecraft configured in the version in effect at arrival, and no parameter failing
-- (missing formula, unreadable bits or unknown kind). Bytes are the bit text in chunks
-- of eight characters; x is their unsigned big-endian value.
WITH f AS (SELECT * FROM telemetry_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),
v AS (SELECT version, min(fetched_at) AS first_fetch FROM config_docs GROUP BY version),
fv AS (SELECT f.*, coalesce((SELECT max(v.version) FROM v WHERE v.first_fetch <= f.received_at),
                            (SELECT min(version) FROM v)) AS config_version FROM f),
sl AS (
  SELECT version, from_json(json_extract(body, '$.data.list'),
                            '[{"spacecraftId":"VARCHAR","spaceIdentificationWord":"VARCHAR"}]') AS arr
  FROM config_docs WHERE endpoint = 'spacecraft_list' AND json_valid(body)
),
sw AS (SELECT version, upper(trim(unnest(arr).spaceIdentificationWord)) AS w FROM sl WHERE arr IS NOT NULL),
sc AS (SELECT DISTINCT version, ('0x' || w)::BIGINT AS spacecraft FROM sw WHERE regexp_full_match(w, '[0-9A-F]+') AND length(ltrim(w, '0')) <= 15),
cf AS (SELECT * FROM fv WHERE payload_type = 'ttc.TelemeterFrame'
         AND EXISTS (SELECT 1 FROM sc WHERE sc.version = fv.config_version AND sc.spacecraft = fv.head.spacecraft)),
p AS (SELECT seq, head.spacecraft AS spacecraft, unnest(range(len(packages))) AS pkg, packages FROM cf
      WHERE packages IS NOT NULL),
q AS (SELECT seq, spacecraft, pkg, packages[pkg + 1].params AS params FROM p),
r AS (SELECT seq, spacecraft, pkg, unnest(range(len(params))) AS pos, params FROM q WHERE params IS NOT NULL),
b AS (SELECT seq, spacecraft, CAST(pkg AS INT) AS pkg, CAST(pos AS INT) AS pos, params[pos + 1].id AS id,
             params[pos + 1].value_origin AS bits FROM r),
fm AS (SELECT * FROM formulas QUALIFY row_number() OVER (PARTITION BY spacecraft, param_id) = 1),
x AS (
  SELECT b.seq, b.pkg, b.pos, fm.kind, fm.coefficients, fm.labels,
         CASE WHEN regexp_full_match(b.bits, '[01]+') THEN
           CAST(list_reduce(list_transform(regexp_extract_all(b.bits, '[01]{1,8}'),
                                           lambda c: CAST(('0b' || c)::BIGINT AS DOUBLE)),
                            lambda a, c: a * 256 + c) AS DOUBLE) END AS xv,
         8 * len(regexp_extract_all(b.bits, '[01]{1,8}')) AS nbits
  FROM b LEFT JOIN fm ON fm.spacecraft = b.spacecraft AND fm.param_id = b.id
),
y AS (
  SELECT *, (kind IS NULL OR xv IS NULL OR kind NOT IN ('unsigned', 'signed', 'polynomial', 'enumeration')) AS failed,
         CASE WHEN kind = 'enumeration' AND xv < 9.0e15 THEN map_extract_value(labels, CAST(xv AS BIGINT)) END AS label
  FROM x
),
bad AS (SELECT DISTINCT seq FROM y WHERE failed)
SELECT seq, pkg, pos,
       CASE kind
         WHEN 'unsigned' THEN xv
         WHEN 'signed' THEN CASE WHEN xv >= pow(2.0, nbits - 1) THEN xv - 2 * pow(2.0, nbits - 1) ELSE xv END
         WHEN 'polynomial' THEN coalesce(coefficients[1], 0.0) + coalesce(coefficients[2], 0.0) * xv
                                + coalesce(coefficients[3], 0.0) * xv * xv
         WHEN 'enumeration' THEN CASE WHEN label IS NULL THEN xv END
       END AS value_number,
       label AS value_label
FROM y WHERE seq NOT IN (SELECT seq FROM bad)
