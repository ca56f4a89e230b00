WITH tested AS (
    SELECT entry_id, city,
        unnest(['contains', 'starts_with', 'ends_with', 'is_null', 'is_not_null', 'wildcard', 'pattern', 'in_list'])
            AS filter_name,
        unnest([
            contains(city, 'San Orvado'), starts_with(city, 'San'), ends_with(city, 'ice'), city IS NULL,
            city IS NOT NULL, city LIKE 'San%', regexp_matches(city, '[A-Z]*ice$'),
            city IN ('San Orvado', 'Los Merrinos')
        ]) AS passes
    FROM (SELECT DISTINCT entry_id, city FROM recalls)
)
SELECT filter_name, entry_id, city FROM tested WHERE passes
