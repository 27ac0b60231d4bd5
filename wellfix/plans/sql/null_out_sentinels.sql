SELECT doc_id, bottom_lat, bottom_lon, surface_lat, surface_lon, surface_x, surface_y, active_datum_value,
       cumgas, cumoil, cumwtr, elev_df, elev_gr, elev_kb, elev_seis, td, whipstock
FROM cleaned_documents
