WITH f AS (SELECT bank_name, arg_min(app_id, position) AS app_name, min(position) AS p FROM app_registry GROUP BY bank_name)
SELECT (row_number() OVER (ORDER BY p, bank_name))::INTEGER AS bank_id, bank_name, app_name FROM f
