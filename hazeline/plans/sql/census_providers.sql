SELECT (row_number() OVER (ORDER BY locations DESC, provider_name))::INTEGER AS list_position, *
FROM (SELECT coalesce(provider.name, '?') AS provider_name, count(*) AS locations FROM directory_locations GROUP BY ALL)
QUALIFY list_position <= 8
