SELECT api_uwi_unformatted AS uwi_10, wellname AS well_name_env FROM env_headers
