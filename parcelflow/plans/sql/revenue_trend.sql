-- Monthly revenue against the month before.
-- uses: dated_shipments
WITH months AS (
    SELECT year, month_num, order_month, count(*) AS shipments, sum(tarif_total) AS revenue
    FROM dated_shipments
    GROUP BY ALL
)
SELECT m.year, m.month_num, m.shipments, m.revenue, p.revenue AS previous_revenue,
       100 * (m.revenue - p.revenue) / nullif(p.revenue, 0) AS growth_percent
FROM months m LEFT JOIN months p ON p.order_month + INTERVAL 1 MONTH = m.order_month
