-- Arrivals by the port's monthly mean temperature in five-degree bands.
SELECT CAST(floor(t.avg_temperature / 5) * 5 AS INTEGER) AS band, count(*) AS arrivals,
       count(DISTINCT f.code_port) AS ports
FROM fact_arrivals_gated f JOIN dim_temperature t
  ON t.port_code = f.code_port AND t.month = f.arrival_month
GROUP BY 1
