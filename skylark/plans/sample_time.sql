-- Sample time of decodable frames: header day (UTC) plus the payload tick count / 10 in ms.
WITH f AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),
d AS (SELECT seq, head, hex(payload) AS h FROM f
      WHERE payload_type = 'ttc.RawData' AND ((head.type = 1050113 AND octet_length(payload) >= 24)
     OR (head.type = 1050115 AND (octet_length(payload) = 16 OR octet_length(payload) >= 20))
     OR (head.type = 1050117 AND octet_length(payload) >= 23)))
SELECT seq, date_trunc('day', timezone('UTC', head.time))
       + to_milliseconds(CAST(floor(CASE WHEN head.type = 1050117 THEN ('0x' || substr(h, 9, 2) || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2))::UBIGINT ELSE ('0x' || substr(h, 11, 2) || substr(h, 9, 2) || substr(h, 7, 2) || substr(h, 5, 2))::UBIGINT END / 10) AS BIGINT)) AS sample_time
FROM d
