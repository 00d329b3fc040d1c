SELECT order_id, order_date_dateorders, shipping_date_dateorders, order_region, order_country, order_city, market,
       shipping_mode, late_delivery_risk, days_for_shipping_real, days_for_shipment_scheduled,
       late AS is_late, try_cast(delay AS INTEGER) AS delay_days,
       order_item_quantity, sales, category_name, customer_segment, department_name
FROM {{lines}}
WHERE greatest(length(market), length(shipping_mode), length(customer_segment), 0) <= 50
  AND greatest(length(order_region), length(order_country), length(order_city), length(category_name),
               length(department_name), 0) <= 100
