-- The JSON export lines in the shape of the table of well documents.
SELECT line_id AS doc_id, landed_at AS exported_at, unnest(from_json(@json_object(json_text), '{
    "repo_id": "VARCHAR",
    "uwi": {"uwi": "VARCHAR", "wsn": "BIGINT", "label": "VARCHAR", "sortname": "VARCHAR"},
    "bhloc": {"lat": "DOUBLE", "lon": "DOUBLE"},
    "locat": {"congress": "VARCHAR", "lat": "DOUBLE", "lon": "DOUBLE", "x": "DOUBLE", "y": "DOUBLE"},
    "well": {"adddate": "VARCHAR", "chgdate": "VARCHAR", "county": "VARCHAR", "elev_fid": "BIGINT",
    "elev_zid": "BIGINT",
             "fieldname": "VARCHAR", "fmattd": "VARCHAR", "histoper": "VARCHAR", "label": "VARCHAR",
             "leasename": "VARCHAR", "leasenumber": "VARCHAR", "operator": "VARCHAR", "prodfm": "VARCHAR",
             "remarks": "VARCHAR", "shortname": "VARCHAR", "state": "VARCHAR", "symbol": "VARCHAR",
             "symcode": "VARCHAR", "wellname": "VARCHAR"},
    "zdata": {"aband_date": "VARCHAR", "active_datum_value": "DOUBLE", "comp_date": "VARCHAR", "cumgas": "DOUBLE",
              "cumoil": "DOUBLE", "cumwtr": "DOUBLE", "elev_df": "DOUBLE", "elev_gr": "DOUBLE", "elev_kb": "DOUBLE",
              "elev_seis": "DOUBLE", "last_act_date": "VARCHAR", "permit_date": "VARCHAR", "report_date": "VARCHAR",
              "rig_date": "VARCHAR", "spud_date": "VARCHAR", "td": "DOUBLE", "whipstock": "DOUBLE",
              "wrs_date": "VARCHAR", "wtrdepth": "DOUBLE"},
    "zflddef": {"active_datum": "VARCHAR"}}'))
FROM well_json_lines
