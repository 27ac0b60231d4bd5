SELECT w.*, e.wellname AS well_name_env
FROM compared_wells w LEFT JOIN env_headers e ON e.api_uwi_unformatted = w.uwi_10
