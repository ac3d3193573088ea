SELECT model, if(model LIKE 'stg%', 'view', 'table') AS materialized, row_count,
       coalesce(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'stg_customers', count(*), sum(total_assets_under_management) FROM {{stg_customers}}
    UNION ALL
    SELECT 'stg_transactions', count(*), sum(transaction_amount) FROM {{stg_transactions}}
    UNION ALL
    SELECT 'stg_compliance_alerts', count(*), count(*) FILTER (is_orphan_customer)
    FROM {{stg_compliance_alerts}}
    UNION ALL
    SELECT 'mart_daily_transaction_summary', count(*), sum(net_flow)
    FROM {{mart_daily_transaction_summary}}
    UNION ALL
    SELECT 'mart_compliance_dashboard', count(*), sum(rolling_30d_alerts_by_segment)::BIGINT
    FROM {{mart_compliance_dashboard}}
    UNION ALL
    SELECT 'mart_customer_risk_profile', count(*), sum(total_transaction_amount)
    FROM {{mart_customer_risk_profile}}
) models(model, row_count, total)
