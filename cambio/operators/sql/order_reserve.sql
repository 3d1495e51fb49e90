-- Reserve of each counted order: amount x (1 + rate/100) [x price for a BUY], rounded to 12 places.
WITH o AS (
  SELECT DISTINCT * FROM trade_order
  WHERE order_type_code IN ('BUY', 'SELL') AND order_amt > 0 AND price_rate > 0
), cur AS (
  SELECT client_id, arg_max_null(status_code, client_status_id) AS status_code
  FROM client_status WHERE client_id IS NOT NULL GROUP BY client_id
), f AS (
  SELECT cur.client_id, fr.fee_rate, 1 + CAST(fr.fee_rate AS DECIMAL(5,2)) * 0.01 AS f
  FROM cur LEFT JOIN fee_rate fr ON fr.status_code = cur.status_code
)
SELECT o.order_id, o.order_type_code, o.account_id, a.client_id, f.fee_rate,
       CAST(CASE WHEN o.order_type_code = 'BUY' THEN ROUND(CAST(o.order_amt AS DECIMAL(38,12)) * CAST(f.f AS DECIMAL(10,4)) * o.price_rate, 12)
                 ELSE ROUND(CAST(o.order_amt AS DECIMAL(38,12)) * CAST(f.f AS DECIMAL(10,4)), 12) END AS DECIMAL(22,12)) AS reserve_amt
FROM o JOIN account a ON a.account_id = o.account_id
LEFT JOIN f ON f.client_id = a.client_id
