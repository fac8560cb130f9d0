-- Raw rows of the snapshot with the greatest name.
SELECT * FROM catalog_raw
WHERE snapshot = (SELECT max(snapshot) FROM catalog_raw)
