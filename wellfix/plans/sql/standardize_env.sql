FROM union_sources WHERE vendor = 'ENV'
