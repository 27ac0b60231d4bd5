SELECT * REPLACE (
    @iso_time(app_row_created) AS app_row_created, @iso_time(app_row_changed) AS app_row_changed,
    @iso_time(aband_date) AS aband_date, @iso_time(comp_date) AS comp_date, @iso_time(permit_date) AS permit_date,
    @iso_time(rig_date) AS rig_date, @iso_time(report_date) AS report_date, @iso_time(spud_date) AS spud_date,
    @iso_time(wrs_date) AS wrs_date,
    @known(bottom_lat) AS bottom_lat, @known(bottom_lon) AS bottom_lon,
    @known(surface_lat) AS surface_lat, @known(surface_lon) AS surface_lon,
    @known(surface_x) AS surface_x, @known(surface_y) AS surface_y, @known(active_datum_value) AS active_datum_value,
    @known(cumgas) AS cumgas, @known(cumoil) AS cumoil, @known(cumwtr) AS cumwtr,
    @known(elev_df) AS elev_df, @known(elev_gr) AS elev_gr, @known(elev_kb) AS elev_kb, @known(elev_seis) AS elev_seis,
    @known(td) AS td, @known(whipstock) AS whipstock)
FROM flatten_nested
