-- Deposits, withdrawals, net and count of counted transfers per account.
WITH t AS (
  SELECT DISTINCT operation_id, account_id, operation_code, operation_amt
  FROM transfer_operation WHERE operation_code IN ('REPLENISHMENT', 'WITHDRAWAL')
)
SELECT t.account_id,
       CAST(COALESCE(SUM(CASE WHEN operation_code = 'REPLENISHMENT' THEN operation_amt END), 0) AS DECIMAL(22,12)) AS deposits,
       CAST(COALESCE(SUM(CASE WHEN operation_code = 'WITHDRAWAL' THEN operation_amt END), 0) AS DECIMAL(22,12)) AS withdrawals,
       CAST(COALESCE(SUM(CASE WHEN operation_code = 'REPLENISHMENT' THEN operation_amt END), 0)
            - COALESCE(SUM(CASE WHEN operation_code = 'WITHDRAWAL' THEN operation_amt END), 0) AS DECIMAL(22,12)) AS net,
       COUNT(*) AS transfers
FROM t JOIN account a ON a.account_id = t.account_id
GROUP BY t.account_id
