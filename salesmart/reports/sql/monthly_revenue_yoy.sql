SELECT m.*, p.net_sales AS prior_year_net_sales,
    {{quotient: (m.net_sales - p.net_sales) * 100; p.net_sales; 2}} AS yoy_growth_pct
FROM monthly_revenue m ASOF LEFT JOIN monthly_revenue p
    ON m.order_month = p.order_month AND m.order_year > p.order_year
