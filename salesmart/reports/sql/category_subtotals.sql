SELECT total_level, if(total_level = 2, 'ALL CATEGORIES', category) AS category,
    if(total_level = 0, subcategory, 'ALL SUBCATEGORIES') AS subcategory,
    {{total: net_sales_amount}} AS net_sales, {{total: gross_profit_amount}} AS gross_profit,
    {{quotient: sum(gross_profit_amount); sum(net_sales_amount); 4}} AS gross_margin_pct
FROM (SELECT *, unnest([0, 1, 2]) AS total_level FROM sales_detail) GROUP BY ALL
