-- Decoded variant per record, 'raw' when the type is unknown or the payload unusable.
WITH f AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, CASE WHEN payload_type = 'ttc.RawData' AND coalesce((head.type = 1050113 AND octet_length(payload) >= 24)      OR (head.type = 1050115 AND (octet_length(payload) = 16 OR octet_length(payload) >= 20))      OR (head.type = 1050117 AND octet_length(payload) >= 23), false)
                 THEN CASE head.type WHEN 1050113 THEN 'range' WHEN 1050115 THEN 'range_rate' ELSE 'angle' END
                 ELSE 'raw' END AS variant
FROM f
