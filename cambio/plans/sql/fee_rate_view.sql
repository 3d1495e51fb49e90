-- Fee as text with two decimals and a percent sign.
SELECT status_nm AS name, CAST(CAST(fee_rate AS DECIMAL(20,2)) AS VARCHAR) || '%' AS fee FROM fee_rate
