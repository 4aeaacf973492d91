-- Range-rate frames: 16-byte short layout or 20+ byte long layout, little-endian.
WITH f AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),
r AS (SELECT seq, head, hex(payload) AS h, octet_length(payload) AS n FROM f
      WHERE head.type = 1050115 AND payload_type = 'ttc.RawData' AND (octet_length(payload) = 16 OR octet_length(payload) >= 20))
SELECT seq,
  date_trunc('day', timezone('UTC', head.time)) + to_milliseconds(CAST(floor(('0x' || substr(h, 11, 2) || substr(h, 9, 2) || substr(h, 7, 2) || substr(h, 5, 2))::UBIGINT / 10) AS BIGINT)) AS sample_time,
  CAST((CASE WHEN ('0x' || substr(h, 19, 2) || substr(h, 17, 2) || substr(h, 15, 2) || substr(h, 13, 2))::UBIGINT >= 2147483648 THEN ('0x' || substr(h, 19, 2) || substr(h, 17, 2) || substr(h, 15, 2) || substr(h, 13, 2))::UBIGINT::HUGEINT - 4294967296 ELSE ('0x' || substr(h, 19, 2) || substr(h, 17, 2) || substr(h, 15, 2) || substr(h, 13, 2))::UBIGINT::HUGEINT END) AS BIGINT) AS speed,
  CAST(CASE WHEN ((('0x' || substr(h, 1, 4))::INT >> 6) & 3) = 2
            THEN CASE WHEN n = 16 THEN (CASE WHEN ('0x' || substr(h, 27, 2) || substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2))::UBIGINT >= 2147483648 THEN ('0x' || substr(h, 27, 2) || substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2))::UBIGINT::HUGEINT - 4294967296 ELSE ('0x' || substr(h, 27, 2) || substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2))::UBIGINT::HUGEINT END) ELSE (CASE WHEN ('0x' || substr(h, 35, 2) || substr(h, 33, 2) || substr(h, 31, 2) || substr(h, 29, 2))::UBIGINT >= 2147483648 THEN ('0x' || substr(h, 35, 2) || substr(h, 33, 2) || substr(h, 31, 2) || substr(h, 29, 2))::UBIGINT::HUGEINT - 4294967296 ELSE ('0x' || substr(h, 35, 2) || substr(h, 33, 2) || substr(h, 31, 2) || substr(h, 29, 2))::UBIGINT::HUGEINT END) END ELSE 0 END AS BIGINT) AS frequency_diff,
  CAST(CASE WHEN n = 16 THEN (CASE WHEN ('0x' || substr(h, 31, 2) || substr(h, 29, 2))::UBIGINT >= 32768 THEN ('0x' || substr(h, 31, 2) || substr(h, 29, 2))::UBIGINT::HUGEINT - 65536 ELSE ('0x' || substr(h, 31, 2) || substr(h, 29, 2))::UBIGINT::HUGEINT END) ELSE (CASE WHEN ('0x' || substr(h, 39, 2) || substr(h, 37, 2))::UBIGINT >= 32768 THEN ('0x' || substr(h, 39, 2) || substr(h, 37, 2))::UBIGINT::HUGEINT - 65536 ELSE ('0x' || substr(h, 39, 2) || substr(h, 37, 2))::UBIGINT::HUGEINT END) END AS INT) AS snr,
  CAST((('0x' || substr(h, 1, 4))::INT >> 6) & 3 AS INT) AS fm
FROM r
