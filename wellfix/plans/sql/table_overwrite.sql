FROM table_rebuild WHERE vendor = 'OCC'
