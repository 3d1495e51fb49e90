-- Opening balance plus the signed sum of counted transfers (exact codes, known account, one row per id).
WITH t AS (
  SELECT DISTINCT operation_id, account_id, operation_code, operation_amt
  FROM transfer_operation WHERE operation_code IN ('REPLENISHMENT', 'WITHDRAWAL')
), s AS (
  SELECT t.account_id,
         SUM(CASE WHEN operation_code = 'REPLENISHMENT' THEN operation_amt ELSE -operation_amt END) AS moved
  FROM t JOIN account a ON a.account_id = t.account_id GROUP BY t.account_id
)
SELECT a.account_id,
       CAST(a.balance_amt + COALESCE(s.moved, 0) AS DECIMAL(22,12)) AS balance_amt,
       CAST(a.frozen_balance_amt AS DECIMAL(22,12)) AS frozen_balance_amt
FROM account a LEFT JOIN s ON s.account_id = a.account_id
