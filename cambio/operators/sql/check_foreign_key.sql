-- Non-NULL references matching no parent key.
SELECT DISTINCT 'account' AS table_name, account_id AS row_id, 'foreign_key:client_id' AS rule FROM account
  WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM client WHERE client_id IS NOT NULL)
UNION SELECT 'account', account_id, 'foreign_key:currency_id' FROM account
  WHERE currency_id IS NOT NULL AND currency_id NOT IN (SELECT currency_id FROM currency WHERE currency_id IS NOT NULL)
UNION SELECT 'client_status', client_status_id, 'foreign_key:client_id' FROM client_status
  WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM client WHERE client_id IS NOT NULL)
UNION SELECT 'client_status', client_status_id, 'foreign_key:status_code' FROM client_status
  WHERE status_code IS NOT NULL AND status_code NOT IN (SELECT status_code FROM fee_rate WHERE status_code IS NOT NULL)
UNION SELECT 'transfer_operation', operation_id, 'foreign_key:account_id' FROM transfer_operation
  WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM account WHERE account_id IS NOT NULL)
UNION SELECT 'trade_order', order_id, 'foreign_key:account_id' FROM trade_order
  WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM account WHERE account_id IS NOT NULL)
UNION SELECT 'trade_order', order_id, 'foreign_key:order_currency_id' FROM trade_order
  WHERE order_currency_id IS NOT NULL AND order_currency_id NOT IN (SELECT currency_id FROM currency WHERE currency_id IS NOT NULL)
UNION SELECT 'trade', transaction_id, 'foreign_key:order_a_id' FROM trade
  WHERE order_a_id IS NOT NULL AND order_a_id NOT IN (SELECT order_id FROM trade_order WHERE order_id IS NOT NULL)
UNION SELECT 'trade', transaction_id, 'foreign_key:order_b_id' FROM trade
  WHERE order_b_id IS NOT NULL AND order_b_id NOT IN (SELECT order_id FROM trade_order WHERE order_id IS NOT NULL)
