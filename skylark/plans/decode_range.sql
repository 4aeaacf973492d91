-- Range frames: little-endian status@0:H time@2:I distance@6:q deltT@14:q snr@22:H.
WITH f AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),
r AS (SELECT seq, head, hex(payload) AS h FROM f
      WHERE head.type = 1050113 AND payload_type = 'ttc.RawData' AND octet_length(payload) >= 24)
SELECT seq,
  date_trunc('day', timezone('UTC', head.time)) + to_milliseconds(CAST(floor(('0x' || substr(h, 11, 2) || substr(h, 9, 2) || substr(h, 7, 2) || substr(h, 5, 2))::UBIGINT / 10) AS BIGINT)) AS sample_time,
  CAST((CASE WHEN ('0x' || substr(h, 27, 2) || substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2) || substr(h, 17, 2) || substr(h, 15, 2) || substr(h, 13, 2))::UBIGINT >= 9223372036854775808 THEN ('0x' || substr(h, 27, 2) || substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2) || substr(h, 17, 2) || substr(h, 15, 2) || substr(h, 13, 2))::UBIGINT::HUGEINT - 18446744073709551616 ELSE ('0x' || substr(h, 27, 2) || substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2) || substr(h, 17, 2) || substr(h, 15, 2) || substr(h, 13, 2))::UBIGINT::HUGEINT END) AS BIGINT) AS distance,
  CAST(CASE WHEN ((('0x' || substr(h, 1, 4))::INT >> 6) & 3) = 2 THEN (CASE WHEN ('0x' || substr(h, 43, 2) || substr(h, 41, 2) || substr(h, 39, 2) || substr(h, 37, 2) || substr(h, 35, 2) || substr(h, 33, 2) || substr(h, 31, 2) || substr(h, 29, 2))::UBIGINT >= 9223372036854775808 THEN ('0x' || substr(h, 43, 2) || substr(h, 41, 2) || substr(h, 39, 2) || substr(h, 37, 2) || substr(h, 35, 2) || substr(h, 33, 2) || substr(h, 31, 2) || substr(h, 29, 2))::UBIGINT::HUGEINT - 18446744073709551616 ELSE ('0x' || substr(h, 43, 2) || substr(h, 41, 2) || substr(h, 39, 2) || substr(h, 37, 2) || substr(h, 35, 2) || substr(h, 33, 2) || substr(h, 31, 2) || substr(h, 29, 2))::UBIGINT::HUGEINT END) ELSE 0 END AS BIGINT) AS delta_t,
  CAST(('0x' || substr(h, 47, 2) || substr(h, 45, 2))::UBIGINT AS INT) AS snr,
  CAST((('0x' || substr(h, 1, 4))::INT >> 6) & 3 AS INT) AS fm
FROM r
