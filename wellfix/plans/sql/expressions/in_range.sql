$1.lat BETWEEN -90 AND 90 AND $1.lon BETWEEN -180 AND 180
