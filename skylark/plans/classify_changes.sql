-- Change notices that reload a dimension.
SELECT seq, CASE WHEN notice_type IN (1, 2) THEN 'devices' ELSE 'spacecraft' END AS refresh
FROM change_notices WHERE notice_type IN (1, 2, 3, 4)
