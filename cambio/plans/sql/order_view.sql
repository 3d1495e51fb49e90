-- Orders with trading pair = account currency code / order currency code.
WITH o AS (SELECT DISTINCT * FROM trade_order)
SELECT o.order_id, o.order_type_code, ca.currency_cd || '/' || co.currency_cd AS trading_pair,
       o.price_rate, o.order_dttm, o.expiration_dttm
FROM o JOIN account a ON a.account_id = o.account_id
JOIN currency ca ON ca.currency_id = a.currency_id JOIN currency co ON co.currency_id = o.order_currency_id
