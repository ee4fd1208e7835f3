-- All tiles of the dashboard side by side.
-- uses: shipment_totals, notification_totals, driver_averages, active_drivers
-- uses: monthly_volume, service_mix, warehouse_load, channel_reliability
SELECT *
FROM shipment_totals
POSITIONAL JOIN notification_totals
POSITIONAL JOIN driver_averages
POSITIONAL JOIN active_drivers
POSITIONAL JOIN (
    SELECT coalesce(list(month_name ORDER BY month_num), ['No Data']) AS monthly_labels,
           coalesce(list(volume ORDER BY month_num), [0]) AS monthly_volumes
    FROM monthly_volume
)
POSITIONAL JOIN (
    SELECT coalesce(list(service_type ORDER BY service_type), []) AS service_types,
           coalesce(list(shipments ORDER BY service_type), []) AS service_counts
    FROM service_mix
)
POSITIONAL JOIN (
    SELECT coalesce(list(warehouse_id ORDER BY warehouse_id), []) AS warehouse_ids,
           coalesce(list(shipments ORDER BY warehouse_id), []) AS warehouse_counts
    FROM warehouse_load
)
POSITIONAL JOIN (
    SELECT coalesce(list(channel ORDER BY channel), []) AS notif_channels,
           coalesce(list(success_rate ORDER BY channel), []) AS notif_success_rates,
           coalesce(list(failure_rate ORDER BY channel), []) AS notif_failure_rates
    FROM channel_reliability
)
