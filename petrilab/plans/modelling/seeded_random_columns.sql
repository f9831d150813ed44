WITH uniform AS (
    SELECT car_id, [
        (('0x' || md5(text)[:8])::BIGINT + 0.5::DOUBLE) / 2 ^ 32
        FOR text IN ['365:' || car_id || ':0', '365:' || car_id || ':1', '4:' || car_id]
    ] AS u
    FROM cars
)
SELECT car_id, sqrt(-2 * ln(u[1])) * cos(2 * pi() * u[2]) AS normal_draw,
       floor(3 * u[3])::INT - 1 AS integer_draw
FROM uniform
