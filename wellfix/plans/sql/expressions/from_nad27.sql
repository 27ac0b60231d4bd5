-- Clarke 1866 to geocentric, the datum shift, and back to a WGS84 latitude by iteration.
CASE WHEN isfinite($1 + $2) AND $2 BETWEEN -90 AND 90 AND $1 BETWEEN -180 AND 180 THEN
    [pow(6378206.4::DOUBLE, 2)
        / sqrt(pow(6378206.4 * cos(radians($2)), 2) + pow(6356583.8 * sin(radians($2)), 2))]
    .list_transform(lambda n: {
        x: n * cos(radians($2)) * cos(radians($1)) - 8,
        y: n * cos(radians($2)) * sin(radians($1)) + 160,
        z: n * pow(6356583.8::DOUBLE / 6378206.4, 2) * sin(radians($2)) + 176})
    .list_transform(lambda c: {
        lon: degrees(atan2(c.y, c.x)),
        lat: degrees(list_reduce(
            repeat([{z: c.z, p: sqrt(c.x * c.x + c.y * c.y), phi: radians($2)}], 8),
            lambda s, _: {z: s.z, p: s.p, phi: atan2(
                s.z + 6378137 * 6.694379990141317e-3 * sin(s.phi)
                    / sqrt(1 - 6.694379990141317e-3 * pow(sin(s.phi), 2)),
                s.p)}).phi)})[1]
END
