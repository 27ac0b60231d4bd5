FROM reconcile_locations WHERE distance_env_occ > 100 AND distance_env_sp > 100 AND distance_occ_sp > 100
