SELECT uwi_10, well_name_env AS well_name, vendor, lat, lon FROM gold_markers
