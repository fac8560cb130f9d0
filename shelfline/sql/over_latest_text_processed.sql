-- Processed rows of the newest snapshot of the text feed.
WITH t AS (PROCESSED_TEXT)
SELECT * FROM t WHERE snapshot = (SELECT max(snapshot) FROM catalog_raw_text)
