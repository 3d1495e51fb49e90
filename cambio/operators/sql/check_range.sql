-- Negative balances and non-positive order amounts or prices.
SELECT DISTINCT 'account' AS table_name, account_id AS row_id, 'range:balance_amt' AS rule FROM account WHERE balance_amt < 0
UNION SELECT 'account', account_id, 'range:frozen_balance_amt' FROM account WHERE frozen_balance_amt < 0
UNION SELECT 'trade_order', order_id, 'range:order_amt' FROM trade_order WHERE order_amt <= 0
UNION SELECT 'trade_order', order_id, 'range:price_rate' FROM trade_order WHERE price_rate <= 0
