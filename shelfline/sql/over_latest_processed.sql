-- Processed rows of the newest snapshot.
SELECT * FROM latest_processed
