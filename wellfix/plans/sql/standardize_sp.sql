FROM union_sources WHERE vendor = 'SP'
