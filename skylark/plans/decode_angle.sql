-- Angle frames: status@0:B time@1:I a@5:i e@9:i deltA1@13:h deltE1@15:h deltA2@17:h deltE2@19:h snr@21:h.
WITH f AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),
r AS (SELECT seq, head, hex(payload) AS h FROM f
      WHERE head.type = 1050117 AND payload_type = 'ttc.RawData' AND octet_length(payload) >= 23)
SELECT seq,
  date_trunc('day', timezone('UTC', head.time)) + to_milliseconds(CAST(floor(('0x' || substr(h, 9, 2) || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2))::UBIGINT / 10) AS BIGINT)) AS sample_time,
  CAST((CASE WHEN ('0x' || substr(h, 17, 2) || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2))::UBIGINT >= 2147483648 THEN ('0x' || substr(h, 17, 2) || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2))::UBIGINT::HUGEINT - 4294967296 ELSE ('0x' || substr(h, 17, 2) || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2))::UBIGINT::HUGEINT END) AS BIGINT) AS a, CAST((CASE WHEN ('0x' || substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2))::UBIGINT >= 2147483648 THEN ('0x' || substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2))::UBIGINT::HUGEINT - 4294967296 ELSE ('0x' || substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2))::UBIGINT::HUGEINT END) AS BIGINT) AS e,
  CAST((CASE WHEN ('0x' || substr(h, 29, 2) || substr(h, 27, 2))::UBIGINT >= 32768 THEN ('0x' || substr(h, 29, 2) || substr(h, 27, 2))::UBIGINT::HUGEINT - 65536 ELSE ('0x' || substr(h, 29, 2) || substr(h, 27, 2))::UBIGINT::HUGEINT END) AS INT) AS delt_a1, CAST((CASE WHEN ('0x' || substr(h, 33, 2) || substr(h, 31, 2))::UBIGINT >= 32768 THEN ('0x' || substr(h, 33, 2) || substr(h, 31, 2))::UBIGINT::HUGEINT - 65536 ELSE ('0x' || substr(h, 33, 2) || substr(h, 31, 2))::UBIGINT::HUGEINT END) AS INT) AS delt_e1,
  CAST((CASE WHEN ('0x' || substr(h, 37, 2) || substr(h, 35, 2))::UBIGINT >= 32768 THEN ('0x' || substr(h, 37, 2) || substr(h, 35, 2))::UBIGINT::HUGEINT - 65536 ELSE ('0x' || substr(h, 37, 2) || substr(h, 35, 2))::UBIGINT::HUGEINT END) AS INT) AS delt_a2, CAST((CASE WHEN ('0x' || substr(h, 41, 2) || substr(h, 39, 2))::UBIGINT >= 32768 THEN ('0x' || substr(h, 41, 2) || substr(h, 39, 2))::UBIGINT::HUGEINT - 65536 ELSE ('0x' || substr(h, 41, 2) || substr(h, 39, 2))::UBIGINT::HUGEINT END) AS INT) AS delt_e2,
  CAST((CASE WHEN ('0x' || substr(h, 45, 2) || substr(h, 43, 2))::UBIGINT >= 32768 THEN ('0x' || substr(h, 45, 2) || substr(h, 43, 2))::UBIGINT::HUGEINT - 65536 ELSE ('0x' || substr(h, 45, 2) || substr(h, 43, 2))::UBIGINT::HUGEINT END) AS INT) AS snr
FROM r
