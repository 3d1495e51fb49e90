-- Tier in force for each side of each trade: the version covering the trade time, highest id on overlap.
WITH t AS (SELECT DISTINCT * FROM trade),
o AS (SELECT DISTINCT order_id, account_id FROM trade_order),
sides AS (
  SELECT t.transaction_id, 'buy' AS side, t.order_a_id AS order_id, t.transaction_dttm FROM t
  UNION ALL SELECT t.transaction_id, 'sell', t.order_b_id, t.transaction_dttm FROM t
),
h AS (
  SELECT client_status_id, client_id, status_code, valid_from,
         LEAD(valid_from) OVER (PARTITION BY client_id ORDER BY client_status_id) AS valid_to
  FROM (SELECT DISTINCT * EXCLUDE (valid_to) FROM client_status WHERE client_id IS NOT NULL)
),
s AS (
  SELECT sides.transaction_id, sides.side, a.client_id, sides.transaction_dttm
  FROM sides JOIN o ON o.order_id = sides.order_id LEFT JOIN account a ON a.account_id = o.account_id
),
v AS (
  SELECT s.transaction_id, s.side, s.client_id, arg_max_null(h.status_code, h.client_status_id) AS status_code
  FROM s LEFT JOIN h ON h.client_id = s.client_id AND h.valid_from <= s.transaction_dttm
       AND (h.valid_to IS NULL OR s.transaction_dttm < h.valid_to)
  GROUP BY s.transaction_id, s.side, s.client_id
)
SELECT v.transaction_id, v.side, v.client_id, v.status_code, f.fee_rate
FROM v LEFT JOIN fee_rate f ON f.status_code = v.status_code
