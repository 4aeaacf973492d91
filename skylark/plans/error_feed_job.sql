-- Running error totals by spacecraft, source and data type.
WITH f AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),
e AS (SELECT seq, head FROM f WHERE (CASE WHEN payload_type IS DISTINCT FROM 'ttc.RawData' THEN 'payload_type'
       WHEN head.type IN (1050113, 1050115, 1050117) AND NOT coalesce((head.type = 1050113 AND octet_length(payload) >= 24)      OR (head.type = 1050115 AND (octet_length(payload) = 16 OR octet_length(payload) >= 20))      OR (head.type = 1050117 AND octet_length(payload) >= 23), false) THEN 'too_short' END) IS NOT NULL)
SELECT head.spacecraft AS spacecraft, head.source AS source, head.type AS bid, CAST(count(*) AS BIGINT) AS error_count
FROM e GROUP BY ALL
