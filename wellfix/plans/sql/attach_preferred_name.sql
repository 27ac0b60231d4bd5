SELECT uwi_10, well_name_env FROM gold_rows
