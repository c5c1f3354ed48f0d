-- Every row of the stored users table, unchanged.
SELECT * FROM stored_users
