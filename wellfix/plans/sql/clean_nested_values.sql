SELECT doc_id, bottom_lat, bottom_lon, surface_lat, surface_lon, surface_x, surface_y, app_row_created, app_row_changed,
       aband_date, active_datum_value, comp_date, cumgas, cumoil, cumwtr, elev_df, elev_gr, elev_kb, elev_seis,
       last_act_date, permit_date, rig_date, report_date, spud_date, td, whipstock, wrs_date, water_depth
FROM cleaned_documents
