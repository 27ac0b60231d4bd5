FROM converted_revisions WHERE uwi_10 IS NOT NULL AND vendor IN ('ENV', 'OCC', 'SP')
