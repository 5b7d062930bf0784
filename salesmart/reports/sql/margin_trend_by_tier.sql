WITH months AS (
    SELECT customer_loyalty_tier, customer_region, category, subcategory, order_year_month,
        {{total: net_sales_amount}} AS net_sales, {{total: gross_profit_amount}} AS gross_profit,
        {{quotient: sum(gross_profit_amount); sum(net_sales_amount); 4}} AS gross_margin_pct
    FROM sales_detail WHERE order_year > 1900 GROUP BY ALL
), shifted AS (
    SELECT * REPLACE (order_year_month + if(order_year_month % 100 = 12, 89, 1) AS order_year_month)
    FROM months
)
SELECT m.*, (m.gross_margin_pct - p.gross_margin_pct)::DECIMAL(18,4) AS margin_change
FROM months m LEFT JOIN shifted p
    USING (customer_loyalty_tier, customer_region, category, subcategory, order_year_month)
