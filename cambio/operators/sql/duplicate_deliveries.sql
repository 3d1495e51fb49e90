-- Ids occurring on two or more rows, with their number of copies.
SELECT * FROM (
  SELECT 'currency' AS table_name, currency_id AS id, COUNT(*) AS copies FROM currency GROUP BY 2
  UNION ALL SELECT 'fee_rate', status_code, COUNT(*) FROM fee_rate GROUP BY 2
  UNION ALL SELECT 'client', client_id, COUNT(*) FROM client GROUP BY 2
  UNION ALL SELECT 'client_status', client_status_id, COUNT(*) FROM client_status GROUP BY 2
  UNION ALL SELECT 'account', account_id, COUNT(*) FROM account GROUP BY 2
  UNION ALL SELECT 'transfer_operation', operation_id, COUNT(*) FROM transfer_operation GROUP BY 2
  UNION ALL SELECT 'trade_order', order_id, COUNT(*) FROM trade_order GROUP BY 2
  UNION ALL SELECT 'trade', transaction_id, COUNT(*) FROM trade GROUP BY 2
) WHERE copies >= 2
