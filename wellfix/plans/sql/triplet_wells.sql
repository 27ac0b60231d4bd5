SELECT uwi_10, well_name, county, operator, spread_m, flagged FROM triplet_details
