FROM chosen_records WHERE uwi_10 IS NOT NULL AND @usable(geom)
