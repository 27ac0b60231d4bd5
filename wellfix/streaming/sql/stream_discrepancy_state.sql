SELECT uwi_10, distance_env_occ, distance_env_sp, distance_occ_sp, revised_at AS last_revised_at
FROM revision_states
QUALIFY step = max(step) OVER (PARTITION BY uwi_10) AND disputed
