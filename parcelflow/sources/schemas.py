"""Schemas of the operational tables, using the source services' table and column names."""

TOPICS = ("order", "shipping", "tracking")

_PARTY_SCHEMA = """struct<
    name: string, phone: string, email: string, full_address: string, city: string,
    coordinate: struct<latitude: double, longitude: double>>"""

OPERATIONAL_SCHEMAS = {
    "order_requests": f"""
        request_id bigint, received_at timestamp_ntz, sender {_PARTY_SCHEMA}, recipient {_PARTY_SCHEMA},
        package struct<
            length: double, width: double, height: double, actual_weight: double, volumetric_weight: double>,
        service_type string, has_insurance boolean, has_packing boolean""",
    "parcel_orders": """
        awb string,
        sender_name string, sender_phone string, sender_email string, sender_address string,
        sender_city string, sender_lat double, sender_lng double,
        recipient_name string, recipient_phone string, recipient_email string, recipient_address string,
        recipient_city string, recipient_lat double, recipient_lng double,
        package_length double, package_width double, package_height double, package_weight double,
        volumetric_weight double, service_type string, has_insurance boolean, has_packing boolean,
        tarif_total double, distance double, eta string, status string, created_at timestamp_ntz""",
    "bus_messages": "seq bigint, received_at timestamp_ntz, topic string, msg_key string, payload string",
    "couriers": "id string, name string, phone_number string, zone string, status string, vehicle_type string",
    "shipping_calls": """
        call_id bigint, received_at timestamp_ntz, kind string, courier_id string, name string,
        phone_number string, zone string, status string, vehicle_type string, order_id string,
        dispatch_id string""",
    "courier_pings": """
        ping_id bigint, pinged_at timestamp_ntz, courier_id string, latitude double, longitude double""",
    "warehouses": """
        warehouse_id string, name string, city string, region string, warehouse_type string,
        lanes array<struct<lane_id: string, priority_type: string>>""",
    "inbound_packages": """
        resi string, warehouse_id string, status string, is_express boolean, special_handling string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "hub_scans": """
        scan_id bigint, received_at timestamp_ntz, resi string, warehouse_id string,
        instructions array<string>""",
    "manifest_calls": """
        call_id bigint, received_at timestamp_ntz, kind string, manifest_id string, truck_id string,
        driver_name string, resi string, warehouse_id string""",
    "tracking_scans": """
        scan_id bigint, received_at timestamp_ntz, resi_id string, location_code string,
        activity_code string, photo_url string, scanned_at timestamp_ntz""",
    "send_attempts": """
        attempt_id bigint, attempted_at timestamp_ntz, event_id string, user_id string, awb string,
        channel string, subject string, body string, success boolean, error_text string""",
}

# The services use different column names for the same identifier, so the names are standardized on read.
COLUMN_RENAMES = {
    "couriers": {"id": "courier_id"},
    "shipping_calls": {"order_id": "awb"},
    "inbound_packages": {"resi": "awb"},
    "hub_scans": {"resi": "awb"},
    "manifest_calls": {"resi": "awb"},
    "tracking_scans": {"resi_id": "awb"},
}
