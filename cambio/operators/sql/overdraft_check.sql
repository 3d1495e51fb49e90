-- First transfer per account after which the running balance is below zero.
WITH t AS (
  SELECT DISTINCT operation_id, account_id, operation_code, operation_amt
  FROM transfer_operation WHERE operation_code IN ('REPLENISHMENT', 'WITHDRAWAL')
), r AS (
  SELECT t.account_id, t.operation_id,
         a.balance_amt + SUM(CASE WHEN operation_code = 'REPLENISHMENT' THEN operation_amt ELSE -operation_amt END)
           OVER (PARTITION BY t.account_id ORDER BY t.operation_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_balance
  FROM t JOIN account a ON a.account_id = t.account_id
)
SELECT account_id, MIN(operation_id) AS operation_id,
       CAST(arg_min(running_balance, operation_id) AS DECIMAL(22,12)) AS running_balance
FROM r WHERE running_balance < 0 GROUP BY account_id
