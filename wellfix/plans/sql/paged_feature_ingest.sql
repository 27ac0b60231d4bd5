FROM bronze_occ_load
