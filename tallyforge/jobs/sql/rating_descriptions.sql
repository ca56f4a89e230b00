SELECT DISTINCT marketplace, star_rating,
    CASE star_rating WHEN 1 THEN 'Poor' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Average' WHEN 4 THEN 'Good'
        ELSE 'Excellent' END AS rating_description
FROM installs
