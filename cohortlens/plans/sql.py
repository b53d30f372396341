"""SQL that states what some jobs return, for tests that run it with DuckDB over
the same tables, registered as views under their names."""

SCAN_EXPERIMENTS = "SELECT * FROM experiments"

ACCOUNT_KEY = """SELECT account_id, account_number, recurly_account_code,
    CASE WHEN account_number IS NOT NULL THEN account_number ELSE recurly_account_code END AS account_key
FROM accounts"""

ROUNDED_MRR = """SELECT account_id, monthly_recurring_revenue,
    CAST(ROUND(monthly_recurring_revenue) AS DECIMAL(15,0)) AS mrr FROM accounts"""

ACCOUNTS_WITHOUT_SUBSCRIPTION = """SELECT DISTINCT a.account_id FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.account_id = a.account_id)
   OR EXISTS (SELECT 1 FROM subscriptions s WHERE s.account_id = a.account_id AND s.subscription_id IS NULL)"""

ADMIN_USAGE_SUMMARY = """WITH pairs AS (
    SELECT DISTINCT admin_account_id, account_id AS project_id FROM projects
    WHERE admin_account_id IS NOT NULL)
SELECT a.admin_account_id,
    CAST(COUNT(DISTINCT a.project_id) AS BIGINT) AS projects,
    (SELECT COUNT(DISTINCT p.account_id) FROM projects p
     WHERE p.admin_account_id = a.admin_account_id AND p.project_platforms = 'web') AS web_projects,
    (SELECT COUNT(*) FROM experiments e WHERE e.account_id IN
        (SELECT q.project_id FROM pairs q WHERE q.admin_account_id = a.admin_account_id)) AS experiments,
    (SELECT COUNT(*) FROM experiments e WHERE e.status = 'Running' AND e.account_id IN
        (SELECT q.project_id FROM pairs q WHERE q.admin_account_id = a.admin_account_id)) AS running,
    (SELECT MAX(e.created_gae) FROM experiments e WHERE e.account_id IN
        (SELECT q.project_id FROM pairs q WHERE q.admin_account_id = a.admin_account_id)) AS last_created
FROM pairs a GROUP BY a.admin_account_id"""

EXPERIMENT_MONTHLY_ACTIVITY = """WITH pairs AS (
    SELECT DISTINCT admin_account_id, account_id AS project_id FROM projects
    WHERE project_platforms = 'web' AND admin_account_id IS NOT NULL)
SELECT q.admin_account_id, CAST(date_trunc('month', e.created_gae) AS DATE) AS month,
    COUNT(*) AS experiments
FROM pairs q JOIN experiments e ON e.account_id = q.project_id
WHERE e.status != 'Not started' AND e.created_gae IS NOT NULL
GROUP BY 1, 2"""

LINKED_ACCOUNT_GROUPS = """WITH RECURSIVE vals AS (
    SELECT DISTINCT account_id, v FROM (
        SELECT account_id, account_number AS v FROM accounts
        UNION ALL SELECT account_id, recurly_account_code FROM accounts)
    WHERE v IS NOT NULL AND v <> ''
), adj AS (
    SELECT DISTINCT a.account_id AS x, b.account_id AS y FROM vals a JOIN vals b ON a.v = b.v
), reach(x, y) AS (
    SELECT x, y FROM adj
    UNION
    SELECT r.x, a.y FROM reach r JOIN adj a ON r.y = a.x
), nodes AS (SELECT DISTINCT account_id FROM accounts)
SELECT n.account_id,
    COALESCE((SELECT MIN(r.y) FROM reach r WHERE r.x = n.account_id), n.account_id) AS group_id,
    CAST(GREATEST(1, (SELECT COUNT(DISTINCT r.y) FROM reach r WHERE r.x = n.account_id)) AS BIGINT) AS group_size
FROM nodes n"""

EXPERIMENT_CURRENT_STATE = """SELECT DISTINCT e.* FROM experiments e
WHERE e.last_modified = (SELECT MAX(x.last_modified) FROM experiments x WHERE x.experiment_id = e.experiment_id)"""

STREAMING_DAILY_EXPERIMENTS = """SELECT account_id AS project_id, CAST(created_gae AS DATE) AS day,
    COUNT(DISTINCT experiment_id) AS created
FROM experiments WHERE created_gae IS NOT NULL GROUP BY 1, 2"""

STREAMING_FEATURE_USAGE = """WITH pairs AS (
    SELECT DISTINCT admin_account_id, account_id AS project_id FROM projects
    WHERE project_platforms = 'web' AND admin_account_id IS NOT NULL)
SELECT q.admin_account_id, COUNT(*) AS experiments,
    COUNT(*) FILTER (WHERE e.activation_mode = 'conditional') AS conditional,
    COUNT(*) FILTER (WHERE e.activation_mode = 'manual') AS manual,
    COUNT(*) FILTER (WHERE e.experiment_type = 'multivariate') AS multivariate,
    COUNT(*) FILTER (WHERE e.experiment_type = 'multipage') AS multipage
FROM pairs q JOIN experiments e ON e.account_id = q.project_id
WHERE e.status != 'Not started'
GROUP BY q.admin_account_id"""

EXPERIMENT_VELOCITY_TREND = f"""WITH activity AS ({EXPERIMENT_MONTHLY_ACTIVITY}),
months AS (
    SELECT admin_account_id, month FROM activity
    UNION
    SELECT admin_account_id, CAST(month + INTERVAL 1 MONTH AS DATE) FROM activity
)
SELECT m.admin_account_id, m.month,
       CAST(coalesce(now.experiments, 0) AS BIGINT) AS experiments,
       CAST(coalesce(old.experiments, 0) AS BIGINT) AS previous_experiments,
       CAST(coalesce(now.experiments, 0) - coalesce(old.experiments, 0) AS BIGINT) AS change
FROM months m
LEFT JOIN activity now ON now.admin_account_id = m.admin_account_id AND now.month = m.month
LEFT JOIN activity old ON old.admin_account_id = m.admin_account_id AND old.month + INTERVAL 1 MONTH = m.month
WHERE m.month <= (SELECT max(month) FROM activity)"""

CRM_BILLING_RECONCILIATION = """WITH sides AS (
    SELECT account_id, max(monthly_recurring_revenue) AS monthly_recurring_revenue,
           coalesce(bool_or(recurly_subscriber = 'Y'), false) AS flagged,
           account_id IN (
               SELECT s.account_id FROM subscriptions s JOIN billing_customers b ON b.customer_id = s.account_code
               WHERE b.current_subscription_state_id IN (1, 4)
           ) AS billed
    FROM accounts GROUP BY account_id
)
SELECT account_id, CASE WHEN flagged THEN 'flagged, not billed' ELSE 'billed, not flagged' END AS issue,
       monthly_recurring_revenue
FROM sides WHERE flagged != billed"""

AUDIENCE_CONFLICTS = f"""WITH named AS (
    SELECT DISTINCT account_id AS project_id, experiment_id, unnest(regexp_extract_all(audiences, '[0-9]+')) AS audience_id
    FROM ({EXPERIMENT_CURRENT_STATE}) WHERE status = 'Running'
)
SELECT * FROM (
    SELECT project_id, audience_id, experiment_id,
           count(*) OVER (PARTITION BY project_id, audience_id) - 1 AS other_experiments
    FROM named
) WHERE other_experiments > 0"""


def _link_counts(source: str, column: str, target: str, key: str) -> str:
    value = "coalesce(account_number, recurly_account_code)" if column == "account_key" else column
    return f"""SELECT '{source}.{column} > {target}.{key}' AS link, count(*) AS source_rows,
    count(*) FILTER (v IS NULL) AS null_rows,
    count(*) FILTER (v IS NOT NULL AND n IS NULL) AS unmatched_rows,
    count(DISTINCT v) FILTER (n IS NULL) AS unmatched_values,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS matched_pairs
FROM (SELECT {value} AS v FROM {source})
LEFT JOIN (SELECT {key} AS w, count(*) AS n FROM {target} GROUP BY {key}) ON v = w"""


SOURCE_LINK_AUDIT = "\nUNION ALL\n".join([
    _link_counts("accounts", "owner_id", "users", "user_id"),
    _link_counts("accounts", "industry_id", "industries", "industry_id"),
    _link_counts("accounts", "account_key", "billing_customers", "customer_id"),
    _link_counts("accounts", "account_key", "projects", "admin_account_id"),
    _link_counts("team_members", "account_id", "accounts", "account_id"),
    _link_counts("team_members", "user_id", "users", "user_id"),
    _link_counts("subscriptions", "account_id", "accounts", "account_id"),
    _link_counts("subscriptions", "account_code", "billing_customers", "customer_id"),
    _link_counts("billing_customers", "current_subscription_id", "plans", "subscription_id"),
    _link_counts("opportunities", "account_id", "accounts", "account_id"),
    _link_counts("experiments", "account_id", "projects", "account_id"),
])
