SELECT order_id, days_for_shipping_real, days_for_shipment_scheduled, late AS is_late FROM {{lines}}
