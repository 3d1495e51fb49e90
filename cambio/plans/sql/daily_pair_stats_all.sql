-- Trades, volume, high and low per pair and day.
WITH t AS (SELECT DISTINCT * FROM trade), o AS (SELECT DISTINCT * FROM trade_order),
p AS (
  SELECT cb.currency_cd AS base_cd, cq.currency_cd AS quote_cd, CAST(t.transaction_dttm AS DATE) AS day,
         o1.order_amt, o1.price_rate
  FROM t JOIN o o1 ON o1.order_id = t.order_a_id JOIN o o2 ON o2.order_id = t.order_b_id
  JOIN currency cb ON cb.currency_id = o1.order_currency_id JOIN currency cq ON cq.currency_id = o2.order_currency_id
)
SELECT base_cd, quote_cd, day, COUNT(*) AS trades, CAST(SUM(order_amt) AS DECIMAL(25,12)) AS volume,
       MAX(price_rate) AS high, MIN(price_rate) AS low
FROM p GROUP BY 1, 2, 3
