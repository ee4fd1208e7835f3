-- Success and failure percentages per channel.
-- uses: fact_notification
SELECT channel, 100 * avg(success::INT) AS success_rate, 100 * avg((NOT success)::INT) AS failure_rate
FROM fact_notification
GROUP BY channel
