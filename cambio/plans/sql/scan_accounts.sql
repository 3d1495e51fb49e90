-- Every account row as stored.
SELECT * FROM account
