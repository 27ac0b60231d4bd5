@in_range($1) AND NOT @zero_point($1)
