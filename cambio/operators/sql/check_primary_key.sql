-- Keys carried by two or more differing rows, and tables holding NULL keys.
WITH k AS (
  SELECT 'currency' AS table_name, currency_id AS id, md5(CAST(currency AS VARCHAR)) AS h FROM currency
  UNION ALL SELECT 'fee_rate', status_code, md5(CAST(fee_rate AS VARCHAR)) FROM fee_rate
  UNION ALL SELECT 'client', client_id, md5(CAST(client AS VARCHAR)) FROM client
  UNION ALL SELECT 'client_status', client_status_id, md5(CAST(client_status AS VARCHAR)) FROM client_status
  UNION ALL SELECT 'account', account_id, md5(CAST(account AS VARCHAR)) FROM account
  UNION ALL SELECT 'transfer_operation', operation_id, md5(CAST(transfer_operation AS VARCHAR)) FROM transfer_operation
  UNION ALL SELECT 'trade_order', order_id, md5(CAST(trade_order AS VARCHAR)) FROM trade_order
  UNION ALL SELECT 'trade', transaction_id, md5(CAST(trade AS VARCHAR)) FROM trade
)
SELECT table_name, id AS row_id, 'primary_key' AS rule FROM k WHERE id IS NOT NULL
GROUP BY table_name, id HAVING COUNT(DISTINCT h) > 1
UNION ALL
SELECT DISTINCT table_name, CAST(NULL AS BIGINT), 'primary_key_null' FROM k WHERE id IS NULL
