-- Port cities held by at least two port codes.
SELECT port_city, count(*) AS ports, list_sort(list(port_code)) AS port_codes
FROM dim_port GROUP BY port_city HAVING count(*) >= 2
