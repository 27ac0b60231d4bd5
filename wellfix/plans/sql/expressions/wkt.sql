replace(printf('POINT(%.7f %.7f)', $1.lon, $1.lat), '-0.0000000', '0.0000000')
