-- The shipments with the parts of their date and the order's remaining columns that reports use.
-- uses: star_schema_load
SELECT s.*, created_at, eta, has_insurance, has_packing, sender_city, recipient_city,
       year(created_at)::INT AS year, quarter(created_at)::INT AS quarter, month(created_at)::INT AS month_num,
       date_trunc('month', created_at)::DATE AS order_month
FROM star_schema_load s JOIN parcel_orders USING (awb)
