-- Every row of ``origins`` beside every row of ``targets``; the statement that uses this one names both.
SELECT o AS origin, t AS target, round(2 * 6371.0088 * asin(least(1, sqrt(
    sin(radians(t.latitude - o.latitude) / 2) ^ 2
    + cos(radians(o.latitude)) * cos(radians(t.latitude)) * sin(radians(t.longitude - o.longitude) / 2) ^ 2
))), 2) AS distance_km,
CASE WHEN distance_km < 5 THEN 'representative' WHEN distance_km < 25 THEN 'indicative'
     ELSE 'not_covered' END AS confidence
FROM origins o, targets t
