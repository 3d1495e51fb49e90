-- Text values longer than their declared width in characters.
SELECT DISTINCT 'client' AS table_name, client_id AS row_id, 'width:first_nm' AS rule FROM client WHERE length(first_nm) > 50
UNION SELECT 'client', client_id, 'width:second_nm' FROM client WHERE length(second_nm) > 50
UNION SELECT 'client', client_id, 'width:phone_no' FROM client WHERE length(phone_no) > 15
UNION SELECT 'client', client_id, 'width:email' FROM client WHERE length(email) > 50
UNION SELECT 'client', client_id, 'width:country_cd' FROM client WHERE length(country_cd) > 3
UNION SELECT 'client', client_id, 'width:passport_series' FROM client WHERE length(passport_series) > 20
UNION SELECT 'client', client_id, 'width:passport_no' FROM client WHERE length(passport_no) > 20
UNION SELECT 'currency', currency_id, 'width:currency_nm' FROM currency WHERE length(currency_nm) > 20
UNION SELECT 'currency', currency_id, 'width:currency_cd' FROM currency WHERE length(currency_cd) > 3
UNION SELECT 'fee_rate', status_code, 'width:status_nm' FROM fee_rate WHERE length(status_nm) > 20
UNION SELECT 'account', account_id, 'width:wallet_no' FROM account WHERE length(wallet_no) > 100
UNION SELECT 'transfer_operation', operation_id, 'width:operation_code' FROM transfer_operation WHERE length(operation_code) > 13
UNION SELECT 'transfer_operation', operation_id, 'width:external_wallet_no' FROM transfer_operation WHERE length(external_wallet_no) > 100
UNION SELECT 'trade_order', order_id, 'width:order_type_code' FROM trade_order WHERE length(order_type_code) > 4
