-- Each known client's open version (highest client_status_id).
WITH s AS (SELECT DISTINCT * FROM client_status WHERE client_id IS NOT NULL),
cur AS (SELECT client_id, arg_max_null(verified_flg, client_status_id) AS verified_flg,
               arg_max_null(frozen_flg, client_status_id) AS frozen_flg, max(client_status_id) AS id
        FROM s GROUP BY client_id)
SELECT c.client_id, c.first_nm || ' ' || c.second_nm AS trader, cur.verified_flg, cur.frozen_flg, s.status_code
FROM cur JOIN s ON s.client_status_id = cur.id JOIN client c ON c.client_id = cur.client_id
