WITH reserved (member_key, member_name, spellings) AS (VALUES
    (-1, 'Unknown', [['-1'], ['UNKNOWN'], ['UNKNOWN', '1'],
        ['Unknown', 'Unknown', 'Unknown', 'false']]),
    (0, 'Not Applicable', [['0'], ['N/A'], ['N/A', '1'],
        ['Not Applicable', 'Not Applicable', 'Not Applicable', 'false']])
), members AS (
    SELECT role_name, member_key, unnest(spellings) AS member,
        if(role_name = 'promotion' AND member_key = 0, 'No Promotion', member_name) AS member_name
    FROM foreign_keys, reserved WHERE fact_name = 'fact_sales'
)
SELECT role_name, member_key, member_name, count(net_sales_amount) AS fact_rows,
    {{total: net_sales_amount}} AS net_sales
FROM members LEFT JOIN sales_pointers USING (role_name, member) GROUP BY ALL
