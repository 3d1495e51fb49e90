-- Pearson correlation of the nmb and olx moving averages against vxc in March 2024, paired by position.
WITH o AS (
  SELECT DISTINCT o.order_id, a.currency_id AS account_currency_id, o.order_currency_id, o.order_dttm, o.price_rate
  FROM (SELECT DISTINCT * FROM trade_order) o JOIN account a ON a.account_id = o.account_id
  WHERE o.order_type_code = 'BUY' AND o.order_amt > 0 AND o.price_rate > 0 AND a.currency_id IS NOT NULL
)
, s AS (
  SELECT c.currency_cd AS series, o.order_dttm, o.order_id, o.price_rate
  FROM o JOIN currency c ON c.currency_id = o.account_currency_id JOIN currency n ON n.currency_id = o.order_currency_id
  WHERE n.currency_cd = 'vxc' AND c.currency_cd IN ('nmb', 'olx')
    AND o.order_dttm BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59'
), m AS (
  SELECT series, ROW_NUMBER() OVER (PARTITION BY series ORDER BY order_dttm, order_id) AS rn,
         AVG(CAST(price_rate AS DOUBLE)) OVER (PARTITION BY series ORDER BY order_dttm, order_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS v
  FROM s
), p AS (SELECT a.v AS x, b.v AS y FROM m a JOIN m b ON a.rn = b.rn AND a.series = 'nmb' AND b.series = 'olx')
SELECT CAST(ROUND(CASE WHEN stddev_pop(x) = 0 OR stddev_pop(y) = 0 THEN NULL
                       ELSE covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END, 3) AS DECIMAL(5,3)) AS pearson_corr
FROM p
