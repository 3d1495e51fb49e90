-- Transfer codes and order sides outside their exact allowed lists.
SELECT DISTINCT 'transfer_operation' AS table_name, operation_id AS row_id, 'allowed:operation_code' AS rule
FROM transfer_operation WHERE operation_code NOT IN ('REPLENISHMENT', 'WITHDRAWAL')
UNION SELECT 'trade_order', order_id, 'allowed:order_type_code' FROM trade_order WHERE order_type_code NOT IN ('BUY', 'SELL')
