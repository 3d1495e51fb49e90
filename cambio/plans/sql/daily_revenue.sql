-- Income per calendar day and coin over all trades, tier in force at trade time.
WITH t AS (SELECT DISTINCT * FROM trade ),
o AS (SELECT DISTINCT * FROM trade_order),
b AS (
  SELECT t.transaction_id, t.transaction_dttm, cu.currency_nm AS coin, o1.price_rate AS p1, o2.price_rate AS p2,
         o1.order_amt AS amt1, o2.order_amt AS amt2, c1.client_id AS c1, c2.client_id AS c2
  FROM t JOIN o o1 ON o1.order_id = t.order_a_id JOIN o o2 ON o2.order_id = t.order_b_id
  JOIN account a1 ON a1.account_id = o1.account_id JOIN account a2 ON a2.account_id = o2.account_id
  JOIN client c1 ON c1.client_id = a1.client_id JOIN client c2 ON c2.client_id = a2.client_id
  JOIN currency cu ON cu.currency_id = o1.order_currency_id
),
x AS (SELECT transaction_id, c1 AS client_id, transaction_dttm FROM b UNION SELECT transaction_id, c2, transaction_dttm FROM b),
h AS (SELECT client_status_id, client_id, status_code, valid_from, LEAD(valid_from) OVER (PARTITION BY client_id ORDER BY client_status_id) AS valid_to FROM (SELECT DISTINCT * EXCLUDE (valid_to) FROM client_status WHERE client_id IS NOT NULL)),
tier AS (SELECT x.transaction_id, x.client_id, arg_max_null(h.status_code, h.client_status_id) AS status_code FROM x LEFT JOIN h ON h.client_id = x.client_id AND h.valid_from <= x.transaction_dttm AND (h.valid_to IS NULL OR x.transaction_dttm < h.valid_to) GROUP BY x.transaction_id, x.client_id),
j AS (
  SELECT b.*, abs(p1 - p2) AS spread,
         (amt1 * CAST(f1.fee_rate AS DECIMAL(5,2)) + amt2 * CAST(f2.fee_rate AS DECIMAL(5,2))) * 0.01 AS fee
  FROM b JOIN tier t1 ON t1.transaction_id = b.transaction_id AND t1.client_id = b.c1
  JOIN fee_rate f1 ON f1.status_code = t1.status_code
  JOIN tier t2 ON t2.transaction_id = b.transaction_id AND t2.client_id = b.c2
  JOIN fee_rate f2 ON f2.status_code = t2.status_code
)
SELECT CAST(transaction_dttm AS DATE) AS day, coin, COUNT(*) AS trades,
       CAST(ROUND(SUM(spread), 12) AS DECIMAL(22,12)) AS spread, CAST(ROUND(SUM(fee), 12) AS DECIMAL(22,12)) AS fee,
       CAST(ROUND(SUM(spread), 12) + ROUND(SUM(fee), 12) AS DECIMAL(22,12)) AS total
FROM j GROUP BY 1, 2
