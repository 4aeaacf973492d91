-- One error per bad frame: wrong payload type, or a known type too short for its layout.
WITH f AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),
e AS (
  SELECT seq, head.spacecraft AS spacecraft, head.source AS source, head.type AS bid, CAST(1 AS BIGINT) AS error_count
  FROM f
  WHERE payload_type IS DISTINCT FROM 'ttc.RawData'
     OR (head.type = 1050113 AND coalesce(octet_length(payload), 0) < 24)
     OR (head.type = 1050115 AND NOT (coalesce(octet_length(payload), 0) = 16 OR coalesce(octet_length(payload), 0) >= 20))
     OR (head.type = 1050117 AND coalesce(octet_length(payload), 0) < 23)
)
SELECT * FROM e
