-- The clean sales-line table: one row per distinct move_id with all columns as stored.
SELECT DISTINCT * FROM sales_moves
