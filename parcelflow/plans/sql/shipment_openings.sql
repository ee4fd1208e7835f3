-- The first order event of each stored order.
-- uses: event_normalization
SELECT awb, min(seq) AS opened_seq
FROM event_normalization SEMI JOIN parcel_orders USING (awb)
WHERE topic = 'order'
GROUP BY awb
