SELECT file_name, f['API'] AS api, f['Regulatory API'] AS regulatory_api,
       @decimal(f['Latitude']) AS latitude, @decimal(f['Longitude']) AS longitude,
       f['County Name'] AS county_name, f['Current Operator'] AS current_operator, f['Lease Name'] AS lease_name,
       f['Well Num'] AS well_num, f['Final Status'] AS final_status
FROM (SELECT file_name, map_from_entries(list((header, value))) AS f
      FROM csv_values WHERE is_first AND record IS NOT NULL GROUP BY file_name, record)
