WITH zones(code, zone_name, zone_no) AS (
    VALUES ('xa', 'North', 1), ('xb', 'North', 1), ('xc', 'South', 2), ('xd', 'East', 3), ('xe', NULL, 4),
        ('zz', 'West', 5)
)
SELECT user_id, app_id, marketplace, zone_name, zone_no
FROM installs LEFT JOIN zones ON marketplace = code
