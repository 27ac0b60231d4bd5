FROM reconcile_locations WHERE starts_with(uwi_10, '042')
