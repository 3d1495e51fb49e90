-- Spread and fee income per coin in March 2024, joining every status version of both clients.
WITH t AS (SELECT DISTINCT * FROM trade WHERE transaction_dttm BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59'),
o AS (SELECT DISTINCT * FROM trade_order),
r AS (SELECT s.client_id, f.fee_rate FROM (SELECT DISTINCT * FROM client_status) s JOIN fee_rate f ON f.status_code = s.status_code),
j AS (
  SELECT cu.currency_nm AS coin, abs(o1.price_rate - o2.price_rate) AS spread,
         (o1.order_amt * CAST(r1.fee_rate AS DECIMAL(5,2)) + o2.order_amt * CAST(r2.fee_rate AS DECIMAL(5,2))) * 0.01 AS fee
  FROM t JOIN o o1 ON o1.order_id = t.order_a_id JOIN o o2 ON o2.order_id = t.order_b_id
  JOIN account a1 ON a1.account_id = o1.account_id JOIN account a2 ON a2.account_id = o2.account_id
  JOIN client c1 ON c1.client_id = a1.client_id JOIN client c2 ON c2.client_id = a2.client_id
  JOIN currency cu ON cu.currency_id = o1.order_currency_id
  JOIN r r1 ON r1.client_id = c1.client_id JOIN r r2 ON r2.client_id = c2.client_id
)
SELECT coin, CAST(ROUND(SUM(spread), 12) AS DECIMAL(22,12)) AS spread, CAST(ROUND(SUM(fee), 12) AS DECIMAL(22,12)) AS fee,
       CAST(ROUND(SUM(spread), 12) + ROUND(SUM(fee), 12) AS DECIMAL(22,12)) AS total
FROM j GROUP BY coin
