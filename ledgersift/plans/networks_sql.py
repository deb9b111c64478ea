"""DuckDB SQL for the network jobs, using transitive closure and all-pairs account comparison."""

from ledgersift.plans.detection_sql import WITH_TRANSFERS
from ledgersift.plans.medallion_sql import WITH_LEDGER

TRANSFER_NETWORKS = f"""{WITH_TRANSFERS},
links AS (SELECT sender, receiver FROM transfers UNION SELECT receiver, sender FROM transfers),
reach(account_id, origin) AS (
    SELECT sender, sender FROM links GROUP BY sender HAVING sender < min(receiver)
    UNION
    SELECT receiver, origin FROM reach JOIN links ON sender = account_id AND origin < receiver
),
members AS (SELECT account_id, min(origin) AS network_id FROM reach GROUP BY account_id)
SELECT account_id, network_id, count(*) OVER (PARTITION BY network_id) AS network_size,
    (sum(sum(money)) OVER (PARTITION BY network_id))::DOUBLE AS network_volume
FROM members LEFT JOIN transfers ON sender = account_id GROUP BY account_id, network_id
"""

CIRCULAR_FLOW_GROUPS = f"""{WITH_TRANSFERS},
links AS (SELECT DISTINCT sender, receiver FROM transfers),
reach(origin, account_id) AS (
    SELECT sender, receiver FROM links
    UNION
    SELECT origin, receiver FROM reach JOIN links ON sender = account_id
),
members AS (
    SELECT account_id, min(origin) AS group_id, count(*) AS group_size
    FROM (SELECT origin, account_id FROM reach INTERSECT SELECT account_id, origin FROM reach) GROUP BY account_id
),
volumes AS (
    SELECT a.group_id, sum(money)::DOUBLE AS internal_volume
    FROM transfers JOIN members AS a ON a.account_id = sender JOIN members AS b ON b.account_id = receiver
    WHERE a.group_id = b.group_id GROUP BY a.group_id
)
SELECT account_id, group_id, group_size, internal_volume FROM members JOIN volumes USING (group_id)
"""

RISK_PROPAGATION = f"""{WITH_TRANSFERS},
shares AS (SELECT sender, receiver, sent / sum(sent) OVER (PARTITION BY sender) AS share FROM transfers WHERE sent > 0),
nodes AS (
    SELECT account_id, account_id IN (SELECT originator_id FROM silver WHERE is_system_flagged = 1) AS is_seed
    FROM (SELECT sender AS account_id FROM shares UNION SELECT receiver FROM shares)
),
scores(pass, account_id, risk_score) AS (
    SELECT 0, account_id, is_seed::DOUBLE FROM nodes
    UNION ALL
    SELECT pass + 1, account_id, sum(part) FROM (
        SELECT pass, account_id, 0.15 * is_seed::DOUBLE AS part FROM scores JOIN nodes USING (account_id)
        UNION ALL
        SELECT pass, receiver, 0.85 * risk_score * share FROM scores JOIN shares ON sender = account_id
    )
    WHERE pass < 20 GROUP BY pass, account_id
)
SELECT account_id, is_seed, risk_score FROM scores JOIN nodes USING (account_id) WHERE pass = 20
"""

LOOKALIKE_ACCOUNTS = f"""{WITH_LEDGER},
members AS (
    SELECT *, count(*) OVER (PARTITION BY originator_id) AS size
    FROM (SELECT DISTINCT originator_id, beneficiary_id FROM silver) QUALIFY size >= 5
)
SELECT a.originator_id AS account_a, b.originator_id AS account_b, count(*) AS shared_beneficiaries,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM members AS a JOIN members AS b ON a.beneficiary_id = b.beneficiary_id AND a.originator_id < b.originator_id
GROUP BY a.originator_id, b.originator_id, a.size, b.size HAVING similarity >= 0.7
"""

TRANSFER_LINKS = f"{WITH_TRANSFERS} SELECT DISTINCT least(sender, receiver), greatest(sender, receiver) FROM transfers"
