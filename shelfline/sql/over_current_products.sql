-- Each product's row from the newest snapshot holding it.
SELECT * FROM current
