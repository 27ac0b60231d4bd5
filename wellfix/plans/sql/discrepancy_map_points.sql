FROM unpivot_source_points WHERE uwi_10 IN (SELECT uwi_10 FROM discrepancy_report)
