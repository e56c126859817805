"""Reference SQL for the `chains` queries."""

from eventknit.plans.rules_sql import (
    CONTEXTS,
    CORRELATED_LOGS,
    LOGS,
    json_object_or_null,
)

_ATTEMPTS = f"""
    {CONTEXTS},
    attempts AS (
        SELECT transaction_id, transaction_id AS root_id, 0 AS n_links
        FROM contexts c ANTI JOIN contexts parent ON parent.transaction_id = c.retry_of
        UNION ALL
        SELECT c.transaction_id, root_id, n_links + 1
        FROM attempts a JOIN contexts c ON c.retry_of = a.transaction_id
    )"""

RETRY_CHAIN_ROOTS = f"""
WITH RECURSIVE {_ATTEMPTS}
SELECT transaction_id, root_id, n_links, root_id IS NULL AS is_cyclic
FROM contexts LEFT JOIN attempts USING (transaction_id)"""

RETRY_CHAIN_OUTCOMES = f"""
WITH RECURSIVE {CORRELATED_LOGS}, {_ATTEMPTS}
SELECT root_id, count(*) AS n_attempts, count(*) FILTER (status = 'complete') AS n_complete,
    count(*) FILTER (status = 'expired') AS n_expired,
    min(closed_at) FILTER (status = 'complete') AS first_complete_at
FROM attempts LEFT JOIN transactions USING (transaction_id)
GROUP BY root_id HAVING n_attempts > 1"""

LINKED_TRANSACTION_GROUPS = f"""
WITH RECURSIVE {LOGS},
mentions AS (
    SELECT transaction_id AS a, body ->> '$.related' AS b
    FROM (SELECT transaction_id, {json_object_or_null("payload")} AS body FROM log_events)
    WHERE json_type(body, '$.related') = 'VARCHAR' AND a <> b
),
links AS MATERIALIZED (SELECT a, b FROM mentions UNION SELECT b, a FROM mentions),
reached AS (
    SELECT a AS node, a AS origin FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = node AND b > origin
)
SELECT node AS transaction_id, min(origin) AS group_id,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY node"""
