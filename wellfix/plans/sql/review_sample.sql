SELECT uwi_10, county, flagged, count(*) OVER (PARTITION BY county, flagged) AS stratum_wells,
       stratum_wells / least(stratum_wells, 5) AS weight
FROM triplet_wells
QUALIFY row_number() OVER (PARTITION BY county, flagged ORDER BY sha256('review:' || uwi_10)) <= 5
