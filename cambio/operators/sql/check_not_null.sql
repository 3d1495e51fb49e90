-- One violation per row and mandatory column holding NULL.
SELECT DISTINCT * FROM (
  SELECT 'currency' AS table_name, currency_id AS row_id, 'not_null:' || c AS rule FROM currency,
    LATERAL (SELECT unnest([CASE WHEN currency_id IS NULL THEN 'currency_id' END, CASE WHEN currency_nm IS NULL THEN 'currency_nm' END,
                            CASE WHEN currency_cd IS NULL THEN 'currency_cd' END]) AS c) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'fee_rate', status_code, 'not_null:' || c FROM fee_rate,
    LATERAL (SELECT unnest([CASE WHEN status_code IS NULL THEN 'status_code' END, CASE WHEN status_nm IS NULL THEN 'status_nm' END,
                            CASE WHEN fee_rate IS NULL THEN 'fee_rate' END]) AS c) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'client', client_id, 'not_null:' || c FROM client,
    LATERAL (SELECT unnest([CASE WHEN client_id IS NULL THEN 'client_id' END, CASE WHEN first_nm IS NULL THEN 'first_nm' END,
                            CASE WHEN second_nm IS NULL THEN 'second_nm' END, CASE WHEN email IS NULL THEN 'email' END,
                            CASE WHEN country_cd IS NULL THEN 'country_cd' END, CASE WHEN passport_series IS NULL THEN 'passport_series' END,
                            CASE WHEN passport_no IS NULL THEN 'passport_no' END]) AS c) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'client_status', client_status_id, 'not_null:' || c FROM client_status,
    LATERAL (SELECT unnest([CASE WHEN client_status_id IS NULL THEN 'client_status_id' END, CASE WHEN verified_flg IS NULL THEN 'verified_flg' END,
                            CASE WHEN frozen_flg IS NULL THEN 'frozen_flg' END, CASE WHEN valid_from IS NULL THEN 'valid_from' END]) AS c) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'account', account_id, 'not_null:' || c FROM account,
    LATERAL (SELECT unnest([CASE WHEN account_id IS NULL THEN 'account_id' END, CASE WHEN wallet_no IS NULL THEN 'wallet_no' END,
                            CASE WHEN balance_amt IS NULL THEN 'balance_amt' END, CASE WHEN frozen_balance_amt IS NULL THEN 'frozen_balance_amt' END]) AS c) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'transfer_operation', operation_id, 'not_null:' || c FROM transfer_operation,
    LATERAL (SELECT unnest([CASE WHEN operation_id IS NULL THEN 'operation_id' END, CASE WHEN operation_code IS NULL THEN 'operation_code' END,
                            CASE WHEN operation_amt IS NULL THEN 'operation_amt' END, CASE WHEN external_wallet_no IS NULL THEN 'external_wallet_no' END,
                            CASE WHEN operation_dttm IS NULL THEN 'operation_dttm' END]) AS c) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'trade_order', order_id, 'not_null:' || c FROM trade_order,
    LATERAL (SELECT unnest([CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN order_type_code IS NULL THEN 'order_type_code' END,
                            CASE WHEN order_amt IS NULL THEN 'order_amt' END, CASE WHEN price_rate IS NULL THEN 'price_rate' END,
                            CASE WHEN order_dttm IS NULL THEN 'order_dttm' END]) AS c) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'trade', transaction_id, 'not_null:' || c FROM trade,
    LATERAL (SELECT unnest([CASE WHEN transaction_id IS NULL THEN 'transaction_id' END, CASE WHEN transaction_dttm IS NULL THEN 'transaction_dttm' END]) AS c) WHERE c IS NOT NULL
)
