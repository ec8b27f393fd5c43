-- The distinct days of both demand tables.
SELECT DISTINCT *, false AS is_future FROM demand_history
UNION ALL BY NAME
SELECT DISTINCT *, true AS is_future FROM demand_future
