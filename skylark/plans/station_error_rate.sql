-- Share of bad tracking frames per station and UTC day of frame time.
WITH f AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),
r AS (
  SELECT CAST(timezone('UTC', head.time) AS DATE) AS day, head.source AS source,
         CASE WHEN payload_type IS DISTINCT FROM 'ttc.RawData'
                OR (head.type = 1050113 AND coalesce(octet_length(payload), 0) < 24)
                OR (head.type = 1050115 AND NOT (coalesce(octet_length(payload), 0) = 16 OR coalesce(octet_length(payload), 0) >= 20))
                OR (head.type = 1050117 AND coalesce(octet_length(payload), 0) < 23)
              THEN 1 ELSE 0 END AS bad
  FROM f WHERE head.time IS NOT NULL
)
SELECT day, source, count(*) AS frames, CAST(sum(bad) AS BIGINT) AS errors, sum(bad) / count(*) AS error_rate
FROM r GROUP BY day, source
