SELECT record_id, regulatory_api, coalesce(regulatory_api, left(api, -4)) AS uwi_10, api AS uwi_14 FROM sp_headers
