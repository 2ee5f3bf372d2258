-- Silver regions: landed rows unchanged.
SELECT region_id, region_name, country, src_file, landed_at FROM region_drops
