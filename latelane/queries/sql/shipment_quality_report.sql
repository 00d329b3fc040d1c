SELECT check_name, failed_rows, total_rows
FROM (
    UNPIVOT (
        SELECT count(*) AS total_rows,
               count(*) - count(order_id) AS null_order_id,
               count(*) - count(order_date_dateorders) AS null_order_date_dateorders,
               count(*) - count(shipping_date_dateorders) AS null_shipping_date_dateorders,
               count(*) - count(order_region) AS null_order_region,
               count(*) - count(order_country) AS null_order_country,
               count(*) - count(order_city) AS null_order_city,
               count(*) - count(market) AS null_market,
               count(*) - count(shipping_mode) AS null_shipping_mode,
               count(*) - count(late_delivery_risk) AS null_late_delivery_risk,
               count(*) - count(days_for_shipping_real) AS null_days_for_shipping_real,
               count(*) - count(days_for_shipment_scheduled) AS null_days_for_shipment_scheduled,
               count(*) - count(order_item_quantity) AS null_order_item_quantity,
               count(*) - count(sales) AS null_sales,
               count(*) - count(category_name) AS null_category_name,
               count(*) - count(customer_segment) AS null_customer_segment,
               count(*) - count(department_name) AS null_department_name,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)) AS repeated_row,
               count(*) FILTER (shipping_date_dateorders < order_date_dateorders) AS shipped_before_ordered,
               count(*) FILTER (days_for_shipping_real < 0 OR days_for_shipment_scheduled < 0) AS negative_days,
               count(*) FILTER (order_item_quantity < 1) AS quantity_below_one,
               count(*) FILTER (late_delivery_risk <> late) AS risk_flag_disagrees
        FROM {{lines}}
    )
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failed_rows
)
