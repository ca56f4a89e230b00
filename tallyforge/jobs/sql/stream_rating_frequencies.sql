SELECT marketplace,
    CASE star_rating WHEN 1 THEN 'Poor' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Average' WHEN 4 THEN 'Good'
        ELSE 'Excellent' END AS rating_description,
    count(*) AS n_ratings,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY marketplace) AS "percent"
FROM (SELECT DISTINCT * FROM installs WHERE star_rating IS NOT NULL)
GROUP BY marketplace, rating_description
