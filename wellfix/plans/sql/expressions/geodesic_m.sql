-- Vincenty's inverse method on WGS84 with twelve iterations, for short and long lines alike.
CASE WHEN @in_range($1) AND @in_range($2) THEN
    [list_reduce(
        repeat([{
            u1: atan((1 - 1 / 298.257223563) * tan(radians($1.lat))),
            u2: atan((1 - 1 / 298.257223563) * tan(radians($2.lat))),
            gap: radians(least(abs($1.lon - $2.lon), 360 - abs($1.lon - $2.lon))),
            more: 0e0, sigma: 0e0, cos2: 0e0, mid: 0e0}], 13),
        lambda was, _: [was]
            .list_transform(lambda s: struct_update(s, sigma := atan2(
                sqrt(pow(cos(s.u2) * sin(s.gap + s.more), 2)
                    + pow(cos(s.u1) * sin(s.u2) - sin(s.u1) * cos(s.u2) * cos(s.gap + s.more), 2)),
                sin(s.u1) * sin(s.u2) + cos(s.u1) * cos(s.u2) * cos(s.gap + s.more))))
            .list_transform(lambda s: struct_insert(s, az :=
                if(s.sigma = 0, 0, cos(s.u1) * cos(s.u2) * sin(s.gap + s.more) / sin(s.sigma))))
            .list_transform(lambda s: struct_update(s,
                cos2 := 1 - s.az * s.az,
                mid := if(abs(s.az) >= 1, 0, cos(s.sigma) - 2 * sin(s.u1) * sin(s.u2) / (1 - s.az * s.az))))
            .list_transform(lambda s: struct_insert(s, c :=
                s.cos2 / 298.257223563 / 16 * (4 + (4 - 3 * s.cos2) / 298.257223563)))
            .list_transform(lambda s: {
                u1: s.u1, u2: s.u2, gap: s.gap,
                more: (1 - s.c) / 298.257223563 * s.az
                    * (s.sigma + s.c * sin(s.sigma) * (s.mid + s.c * cos(s.sigma) * (2 * s.mid * s.mid - 1))),
                sigma: s.sigma, cos2: s.cos2, mid: s.mid})[1])]
    .list_transform(lambda s: struct_insert(s, k := s.cos2 * 6.739496742276434e-3))
    .list_transform(lambda s: struct_insert(s,
        a := 1 + s.k / 16384 * (4096 + s.k * (-768 + s.k * (320 - 175 * s.k))),
        b := s.k / 1024 * (256 + s.k * (-128 + s.k * (74 - 47 * s.k)))))
    .list_transform(lambda s: 6356752.314245179 * s.a * (s.sigma - s.b * sin(s.sigma) * (s.mid + s.b / 4 * (
        cos(s.sigma) * (2 * s.mid * s.mid - 1)
        - s.b / 6 * s.mid * (4 * pow(sin(s.sigma), 2) - 3) * (4 * s.mid * s.mid - 3)))))[1]
END
