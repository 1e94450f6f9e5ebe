-- Stays of the refreshed fact that cover each day, per state, counted day by day.
SELECT s.code_state, d.state_name, s.day, count(*) AS visitors
FROM (SELECT code_state, CAST(unnest(generate_series(arrival_date, departure_date, INTERVAL 1 DAY)) AS DATE) AS day
      FROM refresh_fact_daily WHERE departure_date >= arrival_date) s
LEFT JOIN dim_state d ON d.state_code = s.code_state
GROUP BY s.code_state, d.state_name, s.day
