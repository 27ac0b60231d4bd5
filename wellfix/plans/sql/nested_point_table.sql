SELECT repo_id, uwi, surface_lat, surface_lon, geom.lon AS point_x, geom.lat AS point_y FROM current_documents
