-- Daily price index per brand over representative rows.
SELECT snapshot_date, brand, count(*) AS product_count, avg(currentPrice) AS avg_current_price,
       avg(originalPrice) AS avg_list_price, count(*) FILTER (WHERE discount_percentage > 0) AS discounted_count
FROM dated_reps GROUP BY snapshot_date, brand
