-- Three-order moving average of buy prices per (account currency, order currency) series.
WITH o AS (
  SELECT DISTINCT o.order_id, a.currency_id AS account_currency_id, o.order_currency_id, o.order_dttm, o.price_rate
  FROM (SELECT DISTINCT * FROM trade_order) o JOIN account a ON a.account_id = o.account_id
  WHERE o.order_type_code = 'BUY' AND o.order_amt > 0 AND o.price_rate > 0 AND a.currency_id IS NOT NULL
)
SELECT order_id, account_currency_id, order_currency_id,
       ROW_NUMBER() OVER (PARTITION BY account_currency_id, order_currency_id ORDER BY order_dttm, order_id) AS rn,
       price_rate,
       AVG(CAST(price_rate AS DOUBLE)) OVER (PARTITION BY account_currency_id, order_currency_id ORDER BY order_dttm, order_id
                                           ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM o
