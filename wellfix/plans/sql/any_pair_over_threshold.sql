FROM reconcile_locations WHERE distance_env_occ > 100 OR distance_env_sp > 100 OR distance_occ_sp > 100
