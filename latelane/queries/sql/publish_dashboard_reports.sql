WITH published(report, volume) AS (
    SELECT 'on_time_kpi', total_shipments FROM {{on_time_kpi}}
    UNION ALL SELECT 'late_by_region', total_shipments FROM {{late_by_region}}
    UNION ALL SELECT 'late_by_shipping_mode', total_shipments FROM {{late_by_shipping_mode}}
    UNION ALL SELECT 'late_by_category_top15', total_shipments FROM {{late_by_category_top15}}
    UNION ALL SELECT 'monthly_late_trend', total_shipments FROM {{monthly_late_trend}}
    UNION ALL SELECT 'risk_score', total_shipments FROM {{risk_score}}
    UNION ALL SELECT 'late_by_weather', shipments_in_condition FROM {{late_by_weather}}
)
SELECT report, count(volume) AS row_count, coalesce(sum(volume), 0)::BIGINT AS shipments_covered
FROM unnest(['on_time_kpi', 'late_by_region', 'late_by_shipping_mode', 'late_by_category_top15',
             'monthly_late_trend', 'risk_score', 'late_by_weather']) reports(report)
LEFT JOIN published USING (report)
GROUP BY ALL
