-- One row per parameter, package and parameter positions from 0.
WITH f AS (SELECT * FROM telemetry_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),
p AS (SELECT seq, unnest(range(len(packages))) AS pkg, packages FROM f WHERE packages IS NOT NULL),
q AS (SELECT seq, pkg, packages[pkg + 1].params AS params FROM p),
r AS (SELECT seq, pkg, unnest(range(len(params))) AS pos, params FROM q WHERE params IS NOT NULL)
SELECT seq, CAST(pkg AS INT) AS pkg, CAST(pos AS INT) AS pos, params[pos + 1].id AS id, params[pos + 1].code AS code,
       params[pos + 1].value_origin AS value_origin, params[pos + 1].value AS value, params[pos + 1].health AS health
FROM r
