SELECT vendor, record_id, uwi_10, uwi_14 FROM silver_records WHERE vendor <> 'SP'
