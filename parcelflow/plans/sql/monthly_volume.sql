-- Shipments per month of the year.
-- uses: dated_shipments
SELECT month_num, monthname(order_month) AS month_name, count(*) AS volume FROM dated_shipments GROUP BY ALL
