-- Trades whose two existing orders belong to the same non-NULL client.
WITH t AS (SELECT DISTINCT * FROM trade), o AS (SELECT DISTINCT order_id, account_id FROM trade_order),
oc AS (SELECT o.order_id, a.client_id FROM o LEFT JOIN account a ON a.account_id = o.account_id)
SELECT t.transaction_id, x.client_id, t.order_a_id, t.order_b_id, t.transaction_dttm
FROM t JOIN oc x ON x.order_id = t.order_a_id JOIN oc y ON y.order_id = t.order_b_id
WHERE x.client_id = y.client_id
