SELECT dataset, row_count, coalesce(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'dashboard_kpis', count(*), sum(total_volume) FROM {{dashboard_kpis}}
    UNION ALL
    SELECT 'monthly_transaction_trend', count(*), sum(total_amount)
    FROM {{monthly_transaction_trend}}
    UNION ALL
    SELECT 'alert_breakdown', count(*), sum(alert_count)::BIGINT FROM {{alert_breakdown}}
    UNION ALL
    SELECT 'customer_risk_distribution', count(*), sum(total_alerts)::BIGINT
    FROM {{customer_risk_distribution}}
    UNION ALL
    SELECT 'monthly_alert_trend', count(*), sum(alert_count)::BIGINT FROM {{monthly_alert_trend}}
) datasets(dataset, row_count, total)
