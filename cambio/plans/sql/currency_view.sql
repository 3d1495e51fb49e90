-- Currency codes and names.
SELECT currency_cd AS code, currency_nm AS name FROM currency
