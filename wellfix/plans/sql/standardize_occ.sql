FROM union_sources WHERE vendor = 'OCC'
