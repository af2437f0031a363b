-- uses: current_orders
-- Whatever is used after this file sees the orders' current rows in place of the export.
SELECT * EXCLUDE (last_update_id, last_updated_at) FROM current_orders
