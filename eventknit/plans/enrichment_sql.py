"""Reference SQL for the `enrichment` queries."""

from eventknit.plans.rules_sql import (
    CONTEXT_AT_CLOSING,
    CONTEXTS,
    CORRELATED_LOGS,
    LOGS,
    SLOTS,
)

ENRICH_AND_STORE_RESULTS = f"""
WITH {CORRELATED_LOGS}, {CONTEXTS}
SELECT transaction_id, status, {SLOTS}, closed_at, closed_at::DATE AS close_date, tenant_id,
    flow_name, channel, tenant_name, tier
FROM transactions LEFT JOIN contexts USING (transaction_id) LEFT JOIN tenants USING (tenant_id)
WHERE status <> 'pending'"""

REFRESH_ENRICHMENT = f"""
WITH {CORRELATED_LOGS}, {CONTEXTS}, {CONTEXT_AT_CLOSING}
SELECT transaction_id, a.tenant_id AS old_tenant_id, c.tenant_id AS new_tenant_id,
    a.flow_name AS old_flow_name, c.flow_name AS new_flow_name,
    a.channel AS old_channel, c.channel AS new_channel
FROM at_closing a JOIN contexts c USING (transaction_id)
WHERE (a.tenant_id, a.flow_name, a.channel)
    IS DISTINCT FROM (c.tenant_id, c.flow_name, c.channel)"""

_BUILDS = """
    builds AS (
        SELECT log_id, build, make_timestamp(epoch_us(deployed_at)) AS deployed_at
        FROM logs JOIN deployments d USING (instance_id)
        WHERE epoch_us(d.deployed_at) <= epoch_us(event_ts)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY log_id ORDER BY d.deployed_at DESC, deployment_id DESC)
    )"""

ENRICH_EVENTS_AS_OF = f"""
WITH {LOGS}, {_BUILDS}
SELECT log_id, transaction_id, event_type, instance_id, service_name, host_name, zone_name, build,
    deployed_at
FROM logs LEFT JOIN service_instances USING (instance_id) LEFT JOIN builds USING (log_id)"""

UNMATCHED_TRANSACTIONS = f"""
WITH {LOGS}
SELECT transaction_id, 'no_context' AS finding, count(*) AS n_rows,
    min(arrived_at) AS first_ts, max(arrived_at) AS last_ts
FROM logs ANTI JOIN txn_contexts USING (transaction_id)
WHERE transaction_id IS NOT NULL GROUP BY transaction_id
UNION ALL
SELECT transaction_id, 'no_events', count(*),
    make_timestamp(epoch_us(min(recorded_at))), make_timestamp(epoch_us(max(recorded_at)))
FROM txn_contexts ANTI JOIN logs USING (transaction_id) GROUP BY transaction_id"""

TENANT_OUTCOME_ROLLUP = f"""
WITH {CORRELATED_LOGS}, {CONTEXTS}
SELECT CASE grouping(tier, tenant_id) WHEN 0 THEN 'tenant' WHEN 1 THEN 'tier' ELSE 'all' END
        AS grain,
    tier, tenant_id, count(*) FILTER (status = 'complete') AS n_complete,
    count(*) FILTER (status = 'expired') AS n_expired,
    count(*) FILTER (status = 'pending') AS n_pending,
    n_complete / nullif(n_complete + n_expired, 0) AS complete_share
FROM transactions LEFT JOIN contexts USING (transaction_id) LEFT JOIN tenants USING (tenant_id)
GROUP BY ROLLUP (tier, tenant_id)"""

SLOWEST_PER_TENANT = f"""
WITH {CORRELATED_LOGS}, {CONTEXTS}
SELECT tenant_id,
    row_number() OVER (PARTITION BY tenant_id ORDER BY duration_us DESC, transaction_id)::INT
        AS rank_no,
    transaction_id, duration_us, types[5] AS closing_type
FROM transactions JOIN contexts USING (transaction_id)
WHERE status = 'complete' AND tenant_id IS NOT NULL QUALIFY rank_no <= 5"""

EXPIRY_BY_BUILD = f"""
WITH {CORRELATED_LOGS}, {_BUILDS}
SELECT build, count(DISTINCT transaction_id) AS n_closed,
    count(DISTINCT transaction_id) FILTER (status = 'expired') AS n_expired,
    n_expired / n_closed AS expired_share,
    count(*) FILTER (status = 'expired' AND step_no = n_accepted) AS n_last_seen
FROM labelled JOIN builds USING (log_id)
WHERE accepted AND status <> 'pending' AND build IS NOT NULL GROUP BY build"""
