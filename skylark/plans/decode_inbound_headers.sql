-- Packet header, little-endian for protocol 1 and big-endian for protocol 2.
WITH f AS (SELECT * FROM inbound_packets QUALIFY row_number() OVER (PARTITION BY seq) = 1),
r AS (SELECT seq, data_protocol AS p, hex(value) AS h, octet_length(value) AS n FROM f
      WHERE data_protocol IN (1, 2) AND octet_length(value) >= 26)
SELECT seq,
  CAST(CASE WHEN p = 1 THEN ('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::UBIGINT ELSE ('0x' || substr(h, 1, 8))::UBIGINT END AS BIGINT) AS mission,
  CAST(CASE WHEN p = 1 THEN ('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2))::UBIGINT ELSE ('0x' || substr(h, 9, 8))::UBIGINT END AS BIGINT) AS spacecraft,
  CAST(CASE WHEN p = 1 THEN ('0x' || substr(h, 19, 2) || substr(h, 17, 2))::UBIGINT ELSE ('0x' || substr(h, 17, 4))::UBIGINT END AS BIGINT) AS source,
  CAST(CASE WHEN p = 1 THEN ('0x' || substr(h, 23, 2) || substr(h, 21, 2))::UBIGINT ELSE ('0x' || substr(h, 21, 4))::UBIGINT END AS BIGINT) AS destination,
  CAST(CASE WHEN p = 1 THEN ('0x' || substr(h, 31, 2) || substr(h, 29, 2) || substr(h, 27, 2) || substr(h, 25, 2))::UBIGINT ELSE ('0x' || substr(h, 25, 8))::UBIGINT END AS BIGINT) AS type,
  CAST(('0x' || substr(h, 33, 2))::UBIGINT AS INT) AS flag,
  CAST(('0x' || substr(h, 35, 2))::UBIGINT AS INT) AS transfer_type,
  CAST(CASE WHEN p = 1 THEN (CASE WHEN ('0x' || substr(h, 51, 2) || substr(h, 49, 2) || substr(h, 47, 2) || substr(h, 45, 2) || substr(h, 43, 2) || substr(h, 41, 2) || substr(h, 39, 2) || substr(h, 37, 2))::UBIGINT >= 9223372036854775808 THEN ('0x' || substr(h, 51, 2) || substr(h, 49, 2) || substr(h, 47, 2) || substr(h, 45, 2) || substr(h, 43, 2) || substr(h, 41, 2) || substr(h, 39, 2) || substr(h, 37, 2))::UBIGINT::HUGEINT - 18446744073709551616 ELSE ('0x' || substr(h, 51, 2) || substr(h, 49, 2) || substr(h, 47, 2) || substr(h, 45, 2) || substr(h, 43, 2) || substr(h, 41, 2) || substr(h, 39, 2) || substr(h, 37, 2))::UBIGINT::HUGEINT END)
       ELSE (CASE WHEN ('0x' || substr(h, 37, 16))::UBIGINT >= 9223372036854775808
                  THEN ('0x' || substr(h, 37, 16))::UBIGINT::HUGEINT - 18446744073709551616
                  ELSE ('0x' || substr(h, 37, 16))::UBIGINT::HUGEINT END) END AS BIGINT) AS time_ms,
  CAST(n - 26 AS INT) AS body_length
FROM r
