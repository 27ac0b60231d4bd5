SELECT doc_id, repo_id, d.uwi.uwi AS uwi, d.uwi.wsn AS wsn, d.uwi.label AS uwi_label, d.uwi.sortname AS sortname,
       bhloc.lat AS bottom_lat, bhloc.lon AS bottom_lon,
       locat.congress, locat.lat AS surface_lat, locat.lon AS surface_lon, locat.x AS surface_x, locat.y AS surface_y,
       well.adddate AS app_row_created, well.chgdate AS app_row_changed, well.county, well.elev_fid, well.elev_zid,
       well.fieldname, well.fmattd, well.histoper, well.label AS well_label, well.leasename, well.leasenumber,
       well.operator, well.prodfm, well.remarks, well.shortname, well.state, well.symbol, well.symcode, well.wellname,
       zdata.aband_date, zdata.active_datum_value, zdata.comp_date, zdata.cumgas, zdata.cumoil, zdata.cumwtr,
       zdata.elev_df, zdata.elev_gr, zdata.elev_kb, zdata.elev_seis, zdata.last_act_date, zdata.permit_date,
       zdata.rig_date, zdata.report_date, zdata.spud_date, zdata.td, zdata.whipstock, zdata.wrs_date,
       zdata.wtrdepth AS water_depth, zflddef.active_datum
FROM well_docs d
