SELECT coalesce(map {'N/A': 'No Promotion', 'UNKNOWN': 'Unknown Promotion'}[promotion_id],
        'Promoted') AS promotion_flag,
    count(*) AS line_count, sum(quantity)::BIGINT AS units_sold,
    {{quotient: sum(net_sales_amount); sum(quantity); 2}} AS avg_selling_price_per_unit,
    {{quotient: sum(gross_profit_amount); sum(net_sales_amount); 4}} AS gross_margin_pct
FROM sales_detail GROUP BY ALL
