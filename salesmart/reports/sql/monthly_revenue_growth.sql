SELECT m.*, {{quotient: (m.net_sales - p.net_sales) * 100; p.net_sales; 2}} AS mom_growth_pct, (
    SELECT {{total: net_sales}} FROM monthly_revenue
    WHERE order_year * 100 + order_month <= m.order_year * 100 + m.order_month
) AS running_net_sales
FROM monthly_revenue m ASOF LEFT JOIN monthly_revenue p
    ON m.order_year * 100 + m.order_month > p.order_year * 100 + p.order_month
