-- Each parcel's zone and number of fitting lanes, without the lane that its hash picks.
SELECT resi AS awb, warehouse_id, if(is_express, 100, 10) AS priority,
       if(is_express, 'ZONE_EXPRESS', 'ZONE_REGULAR') AS storage_zone,
       coalesce(list_unique([lane.lane_id FOR lane IN lanes
                             IF lane.priority_type = if(is_express, 'EXPRESS', 'REGULAR')]), 0)::INT AS fitting_lanes
FROM inbound_packages LEFT JOIN warehouses USING (warehouse_id)
