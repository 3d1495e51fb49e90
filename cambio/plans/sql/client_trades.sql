-- Each side of each recorded trade with client, pair, amount and price.
WITH t AS (SELECT DISTINCT * FROM trade), o AS (SELECT DISTINCT * FROM trade_order),
s AS (SELECT transaction_id, 'buy' AS side, order_a_id AS order_id, transaction_dttm FROM t
      UNION ALL SELECT transaction_id, 'sell', order_b_id, transaction_dttm FROM t)
SELECT s.transaction_id, s.side, a.client_id, o.order_id, o.order_type_code,
       cb.currency_cd AS base_cd, cq.currency_cd AS quote_cd, o.order_amt, o.price_rate, s.transaction_dttm
FROM s JOIN o ON o.order_id = s.order_id LEFT JOIN account a ON a.account_id = o.account_id
LEFT JOIN currency cb ON cb.currency_id = CASE WHEN o.order_type_code = 'BUY' THEN o.order_currency_id ELSE a.currency_id END
LEFT JOIN currency cq ON cq.currency_id = CASE WHEN o.order_type_code = 'BUY' THEN a.currency_id ELSE o.order_currency_id END
