-- Recorded trades once per id.
SELECT DISTINCT transaction_id, order_a_id AS buy_order, order_b_id AS sell_order, transaction_dttm FROM trade
