"""Schemas and reader for the input tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = """
    repo_id string,
    uwi struct<uwi string, wsn bigint, label string, sortname string>,
    bhloc struct<lat double, lon double>,
    locat struct<congress string, lat double, lon double, x double, y double>,
    well struct<
        adddate string, chgdate string, county string, elev_fid bigint, elev_zid bigint,
        fieldname string, fmattd string, histoper string, label string, leasename string,
        leasenumber string, operator string, prodfm string, remarks string, shortname string,
        state string, symbol string, symcode string, wellname string>,
    zdata struct<
        aband_date string, active_datum_value double, comp_date string, cumgas double, cumoil double,
        cumwtr double, elev_df double, elev_gr double, elev_kb double, elev_seis double,
        last_act_date string, permit_date string, rig_date string, report_date string, spud_date string,
        td double, whipstock double, wrs_date string, wtrdepth double>,
    zflddef struct<active_datum string>"""

# Explicit schemas avoid a schema inference job on each read and can also be used for streaming reads.
SCHEMAS = {
    "occ_headers": """
        record_id bigint, api string, sh_lat double, sh_lon double, county string, operator string,
        well_name string, well_num string, wellstatus string, welltype string""",
    "env_headers": """
        record_id bigint, api_uwi_unformatted string, latitude double, longitude double,
        stateprovince string, county string, envoperator string, wellname string, wellnumber string,
        envwellstatus string, spuddate date, coordinatesource string""",
    "sp_headers": """
        record_id bigint, api string, regulatory_api string, latitude double, longitude double,
        county_name string, current_operator string, lease_name string, well_num string,
        final_status string""",
    "occ_pages": """
        page_id bigint, pull_id bigint, county string, result_offset int, page_size int,
        fetched_at timestamp_ntz, body string""",
    "env_records": "line_id bigint, fetched_at timestamp_ntz, json_text string",
    "sp_files": "file_id bigint, file_name string, landed_at timestamp_ntz, csv_text string",
    "header_revisions": """
        revision_id bigint, vendor string, uwi_10 string, is_deleted boolean, latitude double,
        longitude double, srid int, county string, operator string, well_name string, well_status string,
        revised_at timestamp_ntz, received_at timestamp_ntz""",
    "field_checks": """
        check_id bigint, uwi_10 string, check_method string, geom_wkt string, accuracy_m double,
        checked_at timestamp_ntz, notes string""",
    "well_docs": f"doc_id bigint, exported_at timestamp_ntz, {DOCUMENT_SCHEMA}",
    "well_json_lines": "line_id bigint, file_name string, landed_at timestamp_ntz, json_text string",
    "counties": """
        county_code string, county_name string, state_code string,
        boundary array<struct<lon double, lat double>>""",
}
# Suffix for the second, later snapshot of each header table.
LATER_SUFFIX = "_later"
SCHEMAS |= {
    name + LATER_SUFFIX: SCHEMAS[name]
    for name in ("occ_headers", "env_headers", "sp_headers")
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a single Parquet file or a folder of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
