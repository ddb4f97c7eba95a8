"""DuckDB SQL equivalents of the social queries, run against the raw tables."""

from tidymill.functions.duckdb_sql import (
    SPACE,
    filled,
    number,
    rounded,
    union_all,
    parse_timestamp_utc,
    whole,
)

IN_WINDOW = "BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2025-12-31'"
_ITEM_KEY_COLUMNS = "request_id, page_no, item_no"


def _json_string_sql(path: str, default: str = "", of: str = "item") -> str:
    return f"coalesce({of} ->> '$.{path}', '{default}')"


def _json_integer_sql(path: str) -> str:
    is_integer = f"json_type(item, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"coalesce(if({is_integer}, try_cast(item ->> '$.{path}' AS BIGINT), NULL), 0)"
    )


def _parse_count_sql(column: str) -> str:
    return f"coalesce({whole(column)}, 0) AS {column}"


def _parse_amount_sql(column: str) -> str:
    return f"coalesce({number(column)}, 0) AS {column}"


# Deduplicated response pages with the parsed ``document`` and the request's ``first_failed_page``.
PAGES_WITH_FIRST_FAILURE = """
SELECT *, min(page_no) FILTER (document IS NULL OR (document ->> '$.error') IS NOT NULL)
    OVER (PARTITION BY request_id) AS first_failed_page
FROM (
    SELECT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL)
        AS document
    FROM (SELECT DISTINCT * FROM feed_responses)
)
"""

_ITEMS = f"""
SELECT request_id, page_no, generate_subscripts(items, 1)::INT AS item_no, feed, parent_id,
    owner_id, coalesce(name, '') AS owner_name, unnest(items) AS item
FROM (SELECT *, json_extract(document, '$.data[*]') AS items FROM ({PAGES_WITH_FIRST_FAILURE}))
LEFT JOIN feed_owners ON owner_id = parent_id
WHERE first_failed_page IS NULL OR page_no < first_failed_page
"""

FEED_RESPONSE_ITEMS = f"""
SELECT {_ITEM_KEY_COLUMNS}, feed, parent_id, item ->> '$.id' AS item_id FROM ({_ITEMS})
"""

FEED_FAILED_REQUESTS = f"""
SELECT request_id, first_failed_page, document ->> '$.error.message' AS error_message
FROM ({PAGES_WITH_FIRST_FAILURE}) WHERE page_no = first_failed_page
"""

FEED_POSTS_FLATTEN = f"""
SELECT {_ITEM_KEY_COLUMNS}, feed, if(feed = 'page_posts', owner_name, NULL) AS page_name,
    if(feed = 'page_posts', owner_id, NULL) AS page_id, {_json_string_sql("id")} AS post_id,
    coalesce(item ->> '$.message', {_json_string_sql("story")}) AS message,
    {_json_string_sql("created_time")} AS created_time, {_json_integer_sql("likes.summary.total_count")} AS likes,
    {_json_integer_sql("comments.summary.total_count")} AS comments, {_json_integer_sql("shares.count")} AS shares
FROM ({_ITEMS}) WHERE feed = 'own_posts' OR (feed = 'page_posts' AND owner_id IS NOT NULL)
"""

FEED_INSIGHTS_FLATTEN = f"""
SELECT {_ITEM_KEY_COLUMNS}, value_no, owner_name AS page_name, owner_id AS page_id,
    {_json_string_sql("name")} AS metric, {_json_string_sql("value", "0", of="reading")} AS value,
    {_json_string_sql("end_time", of="reading")} AS end_time
FROM (
    SELECT *, generate_subscripts(readings, 1)::INT AS value_no, unnest(readings) AS reading
    FROM (SELECT *, json_extract(item, '$.values[*]') AS readings FROM ({_ITEMS}))
    WHERE feed = 'insights' AND owner_id IS NOT NULL
)
"""

_CAMPAIGN_SETTINGS = (
    "status",
    "objective",
    "daily_budget",
    "lifetime_budget",
    "start_time",
    "stop_time",
)
_CAMPAIGN_METRICS = ("impressions", "clicks", "spend", "reach", "ctr", "cpc")
FEED_CAMPAIGNS_FLATTEN = f"""
SELECT {_ITEM_KEY_COLUMNS}, owner_name AS account_name, owner_id AS account_id,
    {_json_string_sql("id")} AS campaign_id, {_json_string_sql("name")} AS campaign_name,
    {", ".join(_json_string_sql(name) + " AS " + name for name in _CAMPAIGN_SETTINGS)},
    {", ".join(_json_string_sql("insights.data[0]." + name, "0") + " AS " + name for name in _CAMPAIGN_METRICS)}
FROM ({_ITEMS}) WHERE feed = 'campaigns' AND owner_id IS NOT NULL
"""

FEED_CONTACTS_FLATTEN = f"""
SELECT {_ITEM_KEY_COLUMNS}, {_json_string_sql("id")} AS friend_id, {_json_string_sql("name")} AS name
FROM ({_ITEMS}) WHERE feed = 'contacts'
"""

_FLAT_FILES = {
    "own_posts": f"({FEED_POSTS_FLATTEN}) WHERE feed = 'own_posts'",
    "page_posts": f"({FEED_POSTS_FLATTEN}) WHERE feed = 'page_posts'",
    "page_insights": f"({FEED_INSIGHTS_FLATTEN})",
    "campaigns": f"({FEED_CAMPAIGNS_FLATTEN})",
    "contacts": f"({FEED_CONTACTS_FLATTEN})",
}
FEED_EXTRACT_ALL = union_all(
    f"""SELECT '{name}' AS output, count(*) AS row_count,
        count(*) > 0 OR {name == "own_posts"} AS written FROM {source}"""
    for name, source in _FLAT_FILES.items()
)

CONTACTS_TRANSFORM = f"""
SELECT friend_id, name, nullif(regexp_split_to_array(name, '{SPACE}+')[1], '') AS first_name,
    nullif(regexp_split_to_array(name, '{SPACE}+')[-1], '') AS last_name
FROM (
    SELECT {_ITEM_KEY_COLUMNS}, {filled("friend_id")} AS friend_id, {filled("name")} AS name
    FROM ({FEED_CONTACTS_FLATTEN})
)
QUALIFY row_number() OVER (PARTITION BY friend_id ORDER BY {_ITEM_KEY_COLUMNS}) = 1
"""

CONTACTS_SUMMARY = f"""
SELECT 'Total Friends' AS metric, count(*) AS value FROM ({CONTACTS_TRANSFORM})
"""


def _build_posts_query(source: str, feed: str) -> str:
    return f"""
    SELECT *, likes + comments + shares AS total_interactions,
        likes + 2 * comments + 3 * shares AS engagement_score, created_time::DATE AS date
    FROM (
        SELECT {filled("page_name")} AS page_name, {filled("post_id")} AS post_id,
            {parse_timestamp_utc("created_time")} AS created_time, {filled("message")} <> '' AS has_text,
            {_parse_count_sql("likes")}, {_parse_count_sql("comments")}, {_parse_count_sql("shares")}
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {source}) WHERE feed = '{feed}'
    )
    WHERE created_time {IN_WINDOW}
    """


_OWN_POSTS = _build_posts_query("posts", "own_posts")
PAGE_POSTS = _build_posts_query("posts", "page_posts")
_POST_DETAIL_COLUMNS = (
    "post_id, created_time, likes, comments, shares, total_interactions"
)
_POST_TOTALS = """count(*) AS total_posts, sum(likes)::BIGINT AS total_likes,
    sum(comments)::BIGINT AS total_comments, sum(shares)::BIGINT AS total_shares"""
PAGE_TOTALS = f"{_POST_TOTALS}, {rounded('sum(total_interactions) / count(*)')} AS avg_interactions"

OWN_POSTS_TRANSFORM = f"SELECT {_POST_DETAIL_COLUMNS}, engagement_score, has_text, date FROM ({_OWN_POSTS})"

OWN_POSTS_DAILY_SUMMARY = f"""
SELECT date, {_POST_TOTALS}, {rounded("sum(engagement_score) / count(*)")} AS avg_engagement_score
FROM ({_OWN_POSTS}) GROUP BY 1
"""

_INTERACTION_SHARE = (
    "total_interactions / nullif(sum(total_interactions) OVER (), 0) * 100"
)
PAGE_POSTS_TRANSFORM = f"""
SELECT {_POST_DETAIL_COLUMNS}, {rounded(_INTERACTION_SHARE, 4)} AS engagement_rate FROM ({PAGE_POSTS})
"""

PAGE_POSTS_SUMMARY = f"SELECT page_name, {PAGE_TOTALS} FROM ({PAGE_POSTS}) GROUP BY 1"

FEED_TO_PAGE_SUMMARY = f"""
SELECT page_name, {PAGE_TOTALS} FROM ({_build_posts_query(f"({FEED_POSTS_FLATTEN})", "page_posts")}) GROUP BY 1
"""

_INSIGHTS = f"""
SELECT *, end_time::DATE AS date
FROM (
    SELECT {filled("page_name")} AS page_name, {filled("metric")} AS metric, {_parse_amount_sql("value")},
        {parse_timestamp_utc("end_time")} AS end_time
    FROM page_insights
)
WHERE end_time {IN_WINDOW}
"""

INSIGHTS_TRANSFORM = f"SELECT * EXCLUDE (page_name) FROM ({_INSIGHTS})"

_METRIC_SUMS = ", ".join(
    f"coalesce(sum(value) FILTER (metric = '{metric}'), 0) AS {metric}"
    for metric in ("page_engaged_users", "page_fans", "page_impressions", "page_reach")
)
INSIGHTS_PIVOT = (
    f"SELECT page_name, date, {_METRIC_SUMS} FROM ({_INSIGHTS}) GROUP BY 1, 2"
)

INSIGHTS_DAILY_TOTALS = f"""
SELECT date, metric, sum(value) AS total_value FROM ({_INSIGHTS}) GROUP BY 1, 2
"""

PAGE_DAY_ENGAGEMENT = f"""
SELECT page_name, date, coalesce(posted, 0) AS total_posts,
    coalesce(interactions, 0)::BIGINT AS total_interactions, page_reach,
    {rounded("coalesce(interactions, 0) / nullif(page_reach, 0)", 4)} AS interactions_per_reach
FROM (
    SELECT page_name, date, count(*) AS posted, sum(total_interactions) AS interactions
    FROM ({PAGE_POSTS}) GROUP BY 1, 2
)
FULL JOIN ({INSIGHTS_PIVOT}) USING (page_name, date)
"""

REPORTED_STATUS = f"{filled('status')} IN ('ACTIVE', 'PAUSED', 'COMPLETED')"
CAMPAIGNS_TRANSFORM = f"""
SELECT *, coalesce({rounded("clicks / nullif(impressions, 0) * 100", 4)}, 0) AS ctr_calculated,
    coalesce({rounded("spend / nullif(clicks, 0)", 4)}, 0) AS cpc_calculated,
    coalesce({rounded("spend / nullif(impressions, 0) * 1000", 4)}, 0) AS cpm,
    coalesce({rounded("clicks / nullif(reach, 0)", 4)}, 0) AS conversion_efficiency
FROM (
    SELECT {filled("account_name")} AS account_name, nullif(account_id, '') AS account_id,
        nullif(campaign_id, '') AS campaign_id, {filled("campaign_name")} AS campaign_name,
        {filled("status")} AS status, {filled("objective")} AS objective,
        {_parse_amount_sql("daily_budget")}, {_parse_amount_sql("lifetime_budget")},
        {parse_timestamp_utc("start_time")} AS start_time, nullif(stop_time, '') AS stop_time,
        {_parse_count_sql("impressions")}, {_parse_count_sql("clicks")}, {_parse_amount_sql("spend")}, {_parse_count_sql("reach")},
        {_parse_amount_sql("ctr")}, {_parse_amount_sql("cpc")}
    FROM campaigns
)
WHERE {REPORTED_STATUS} AND start_time {IN_WINDOW}
"""


def _exact_sum_sql(column: str) -> str:
    return f"sum({column}::DECIMAL(30, 6))::DOUBLE"


_CAMPAIGN_COUNTS = """sum(impressions)::BIGINT AS total_impressions,
    sum(clicks)::BIGINT AS total_clicks"""

CAMPAIGNS_BY_OBJECTIVE = f"""
SELECT objective, count(campaign_id) AS total_campaigns, {rounded(_exact_sum_sql("spend"))} AS total_spend,
    {_CAMPAIGN_COUNTS}, sum(reach)::BIGINT AS total_reach,
    {rounded(_exact_sum_sql("ctr_calculated") + " / count(*)")} AS avg_ctr,
    {rounded(_exact_sum_sql("cpc_calculated") + " / count(*)")} AS avg_cpc,
    {rounded(_exact_sum_sql("cpm") + " / count(*)")} AS avg_cpm
FROM ({CAMPAIGNS_TRANSFORM}) GROUP BY 1
"""

CAMPAIGNS_BY_ACCOUNT = f"""
SELECT account_name, count(campaign_id) AS total_campaigns, sum(spend) AS total_spend,
    {_CAMPAIGN_COUNTS}, avg(ctr_calculated) AS avg_ctr
FROM ({CAMPAIGNS_TRANSFORM}) GROUP BY 1
"""

_OUTPUTS = {
    "own_posts_transform": OWN_POSTS_TRANSFORM,
    "own_posts_daily_summary": OWN_POSTS_DAILY_SUMMARY,
    "page_posts_transform": PAGE_POSTS_TRANSFORM,
    "page_posts_summary": PAGE_POSTS_SUMMARY,
    "insights_transform": INSIGHTS_TRANSFORM,
    "insights_pivot": INSIGHTS_PIVOT,
    "insights_daily_totals": INSIGHTS_DAILY_TOTALS,
    "campaigns_transform": CAMPAIGNS_TRANSFORM,
    "campaigns_by_objective": CAMPAIGNS_BY_OBJECTIVE,
    "campaigns_by_account": CAMPAIGNS_BY_ACCOUNT,
    "contacts_transform": CONTACTS_TRANSFORM,
    "contacts_summary": CONTACTS_SUMMARY,
}
SOCIAL_TRANSFORM_ALL = union_all(
    f"SELECT '{name}' AS output, count(*) AS row_count FROM ({query})"
    for name, query in _OUTPUTS.items()
)

POSTS_CSV_ROUND_TRIP = "SELECT nullif(COLUMNS(*), '') FROM posts"
