-- One stored tweet row per non-null id: the earliest inserted.
SELECT * FROM stored_tweet WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1
