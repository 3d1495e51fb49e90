-- Each counted transfer with its signed amount and the running balance in operation_id order.
WITH t AS (
  SELECT DISTINCT operation_id, account_id, operation_code, operation_amt, operation_dttm
  FROM transfer_operation WHERE operation_code IN ('REPLENISHMENT', 'WITHDRAWAL')
), s AS (
  SELECT t.account_id, t.operation_id, t.operation_dttm,
         CAST(CASE WHEN operation_code = 'REPLENISHMENT' THEN operation_amt ELSE -operation_amt END AS DECIMAL(22,12)) AS signed_amt,
         a.balance_amt
  FROM t JOIN account a ON a.account_id = t.account_id
)
SELECT account_id, operation_id, operation_dttm, signed_amt,
       CAST(balance_amt + SUM(signed_amt) OVER (PARTITION BY account_id ORDER BY operation_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,12)) AS running_balance
FROM s
