-- Clients with phone, email (local part) and passport masked; lengths kept.
SELECT client_id, first_nm || ' ' || second_nm AS name,
       CASE WHEN phone_no IS NULL THEN NULL WHEN length(phone_no) <= 4 THEN repeat('*', length(phone_no)) ELSE substring(phone_no, 1, 2) || repeat('*', length(phone_no) - 4) || substring(phone_no, length(phone_no) - 1, 2) END AS phone_no,
       country_cd,
       CASE WHEN email IS NULL THEN NULL
            WHEN position('@' IN email) = 0 THEN CASE WHEN email IS NULL THEN NULL WHEN length(email) <= 4 THEN repeat('*', length(email)) ELSE substring(email, 1, 2) || repeat('*', length(email) - 4) || substring(email, length(email) - 1, 2) END
            ELSE CASE WHEN substring(email, 1, position('@' IN email) - 1) IS NULL THEN NULL WHEN length(substring(email, 1, position('@' IN email) - 1)) <= 4 THEN repeat('*', length(substring(email, 1, position('@' IN email) - 1))) ELSE substring(substring(email, 1, position('@' IN email) - 1), 1, 2) || repeat('*', length(substring(email, 1, position('@' IN email) - 1)) - 4) || substring(substring(email, 1, position('@' IN email) - 1), length(substring(email, 1, position('@' IN email) - 1)) - 1, 2) END || substring(email, position('@' IN email)) END AS email,
       (CASE WHEN passport_series IS NULL THEN NULL WHEN length(passport_series) <= 4 THEN repeat('*', length(passport_series)) ELSE substring(passport_series, 1, 2) || repeat('*', length(passport_series) - 4) || substring(passport_series, length(passport_series) - 1, 2) END) || ' ' || (CASE WHEN passport_no IS NULL THEN NULL WHEN length(passport_no) <= 4 THEN repeat('*', length(passport_no)) ELSE substring(passport_no, 1, 2) || repeat('*', length(passport_no) - 4) || substring(passport_no, length(passport_no) - 1, 2) END) AS passport
FROM client
