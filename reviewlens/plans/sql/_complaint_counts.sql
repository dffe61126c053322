cc_flag AS (SELECT bank, ${complaint} AS is_c FROM cc_src),
cc AS (
    SELECT bank, false AS is_total, count(*) FILTER (WHERE is_c)::BIGINT AS complaints FROM cc_flag GROUP BY bank
    UNION ALL
    SELECT NULL, true, count(*) FILTER (WHERE is_c)::BIGINT FROM cc_flag HAVING count(*) > 0
)
