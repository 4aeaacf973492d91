-- Status bit fields, most significant bit first over the status bytes in wire order.
WITH f AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),
d AS (SELECT seq, head.type AS t, ('0x' || substr(hex(payload), 1, 4))::INT AS w2,
             ('0x' || substr(hex(payload), 1, 2))::INT AS w1 FROM f
      WHERE payload_type = 'ttc.RawData' AND ((head.type = 1050113 AND octet_length(payload) >= 24)
     OR (head.type = 1050115 AND (octet_length(payload) = 16 OR octet_length(payload) >= 20))
     OR (head.type = 1050117 AND octet_length(payload) >= 23)))
SELECT seq,
  CAST(CASE WHEN t = 1050117 THEN (w1 >> 6) & 3 ELSE (w2 >> 14) & 3 END AS INT) AS channel,
  CAST(CASE WHEN t = 1050117 THEN (w1 >> 4) & 3 ELSE (w2 >> 12) & 3 END AS INT) AS model,
  CAST(CASE WHEN t = 1050113 THEN (w2 >> 10) & 3 END AS INT) AS cm,
  CAST(CASE WHEN t = 1050117 THEN w1 & 3 ELSE (w2 >> 8) & 3 END AS INT) AS spectrum,
  CAST(CASE WHEN t <> 1050117 THEN (w2 >> 6) & 3 END AS INT) AS fm,
  CAST(CASE WHEN t = 1050113 THEN (w2 >> 5) & 1 END AS INT) AS mix_frequency,
  CAST(CASE WHEN t = 1050113 THEN (w2 >> 4) & 1 END AS INT) AS measure_frequency,
  CAST(CASE WHEN t = 1050113 THEN (w2 >> 3) & 1 END AS INT) AS ttc_rate,
  CAST(CASE WHEN t = 1050113 THEN (w2 >> 2) & 1 END AS INT) AS measure_num,
  CAST(CASE WHEN t = 1050113 THEN w2 & 3 WHEN t = 1050117 THEN (w1 >> 2) & 3 END AS INT) AS sample_rate,
  CAST(CASE WHEN t = 1050115 THEN (w2 >> 10) & 3 END AS INT) AS speed_calculus,
  CAST(CASE WHEN t = 1050115 THEN (w2 >> 3) & 7 END AS INT) AS sample_cycle
FROM d
