-- Each client's versions in client_status_id order, closed at the next version's valid_from.
WITH s AS (SELECT DISTINCT * EXCLUDE (valid_to) FROM client_status WHERE client_id IS NOT NULL)
SELECT client_status_id, client_id, verified_flg, frozen_flg, status_code, valid_from,
       LEAD(valid_from) OVER (PARTITION BY client_id ORDER BY client_status_id) AS valid_to
FROM s
