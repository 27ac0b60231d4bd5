SELECT doc_id, app_row_created, app_row_changed, aband_date, comp_date, permit_date, rig_date, report_date, spud_date,
       wrs_date
FROM cleaned_documents
