SELECT uwi_10, vendor_a, vendor_b, distance_m FROM chosen_pairs
