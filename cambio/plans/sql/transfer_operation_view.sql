-- Transfers of accounts with known client and currency, both wallets masked.
WITH t AS (SELECT DISTINCT * FROM transfer_operation)
SELECT t.operation_id, c.first_nm || ' ' || c.second_nm AS trader, cu.currency_cd, t.operation_code, t.operation_amt,
       CASE WHEN a.wallet_no IS NULL THEN NULL WHEN length(a.wallet_no) <= 4 THEN repeat('*', length(a.wallet_no)) ELSE substring(a.wallet_no, 1, 2) || repeat('*', length(a.wallet_no) - 4) || substring(a.wallet_no, length(a.wallet_no) - 1, 2) END AS wallet_no, CASE WHEN t.external_wallet_no IS NULL THEN NULL WHEN length(t.external_wallet_no) <= 4 THEN repeat('*', length(t.external_wallet_no)) ELSE substring(t.external_wallet_no, 1, 2) || repeat('*', length(t.external_wallet_no) - 4) || substring(t.external_wallet_no, length(t.external_wallet_no) - 1, 2) END AS external_wallet_no, t.operation_dttm
FROM t JOIN account a ON a.account_id = t.account_id JOIN client c ON c.client_id = a.client_id
JOIN currency cu ON cu.currency_id = a.currency_id
