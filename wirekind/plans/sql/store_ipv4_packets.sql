SELECT DISTINCT * EXCLUDE (arrived_at) FROM frames WHERE ip_src IS NOT NULL
