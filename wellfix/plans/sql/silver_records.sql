FROM silver_occ UNION ALL FROM silver_env UNION ALL FROM silver_sp
