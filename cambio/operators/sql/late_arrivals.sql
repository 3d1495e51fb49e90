-- Rows whose time is earlier than the latest time of any row with a smaller id.
WITH r AS (
  SELECT 'client_status' AS table_name, client_status_id AS id, valid_from AS event_time,
         MAX(valid_from) OVER (PARTITION BY client_id ORDER BY client_status_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max_time
  FROM (SELECT DISTINCT client_status_id, client_id, valid_from FROM client_status WHERE client_id IS NOT NULL)
  UNION ALL
  SELECT 'transfer_operation', operation_id, operation_dttm,
         MAX(operation_dttm) OVER (ORDER BY operation_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  FROM (SELECT DISTINCT operation_id, operation_dttm FROM transfer_operation)
  UNION ALL
  SELECT 'trade_order', order_id, order_dttm,
         MAX(order_dttm) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  FROM (SELECT DISTINCT order_id, order_dttm FROM trade_order)
  UNION ALL
  SELECT 'trade', transaction_id, transaction_dttm,
         MAX(transaction_dttm) OVER (ORDER BY transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  FROM (SELECT DISTINCT transaction_id, transaction_dttm FROM trade)
)
SELECT table_name, id, event_time, previous_max_time,
       CAST(epoch(previous_max_time) - epoch(event_time) AS BIGINT) AS lag_seconds
FROM r WHERE event_time < previous_max_time
