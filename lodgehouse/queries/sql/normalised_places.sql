-- DuckDB upper-cases letter by letter, so the sharp s is spelled out first.
SELECT upper(replace(trim(l.country, ' '), 'ß', 'ss')) AS country,
    upper(replace(trim(l.city, ' '), 'ß', 'ss')) AS city,
    count(*) AS listings, count(DISTINCT l.city) AS city_spellings
FROM current_listings l GROUP BY 1, 2
