"""Expected-rows SQL for the jobs in :mod:`lorekeep.plans.queries` and :mod:`lorekeep.plans.jobs`.

Each constant states, in DuckDB SQL over the tables registered as views under
their own names, what one job returns.  They are written the plain way
(global windows, nested-loop matches, pairwise tag comparison) so that they
check the distributed rewrites.  Per-user and per-record jobs use the same
parameter rules as :mod:`lorekeep.plans.params`.  Jobs whose result is not
fixed (a seeded random pick, a nested document, the page-load bundle) have no
entry.
"""

from __future__ import annotations

from lorekeep.functions.levels import LEVEL_KEY_SQL, LEVEL_NUM_SQL
from lorekeep.functions.text import ESCAPE_SQL, HASHTAGS_SQL, MATCH_SQL, NORMALIZE_SQL, TRIM_SQL
from lorekeep.functions.whitespace import fill
from lorekeep.functions.years import YEAR_SQL


def _esc(c: str) -> str:
    return fill(ESCAPE_SQL, c=c)


LN = fill(LEVEL_NUM_SQL, c="level")
LK = fill(LEVEL_KEY_SQL, c="level")
YR = fill(YEAR_SQL, c="date")
HT = fill(HASHTAGS_SQL, c="tags")
ORD = "category_pos, record_pos"
RECORD_COLS = (
    "id, title, summary, body, level, tags, date, category_id, category_name, category_pos, record_pos"
)

# Parameters, as chosen in lorekeep.plans.params.
ACTIVE_USER = (
    "(SELECT user_id FROM star_toggles GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)"
)
LARGEST_CATEGORY = (
    "(SELECT category_id FROM lore_records GROUP BY category_id, category_pos "
    "ORDER BY count(*) DESC, category_pos, category_id LIMIT 1)"
)
FIRST_TAGGED = f"(SELECT id FROM lore_records WHERE len(tags) > 0 ORDER BY {ORD} LIMIT 1)"
LEVEL = "4"
QUERY = fill(NORMALIZE_SQL, c="' Archive '")

# Toggle folding: distinct clicks, then per-pair counts, then the odd pairs.
PAIRS = (
    "SELECT user_id, record_id, count(*) AS n, max(seq) AS last_seq FROM "
    "(SELECT DISTINCT user_id, seq, record_id FROM star_toggles WHERE record_id IS NOT NULL) "
    "GROUP BY user_id, record_id"
)
MARKS = f"SELECT user_id, record_id, last_seq AS added_seq FROM ({PAIRS}) WHERE n % 2 = 1"
USER_MARKS = f"SELECT record_id FROM ({MARKS}) WHERE user_id = {ACTIVE_USER}"

CARD = (
    f"{_esc('title')} AS title_html, {_esc('summary')} AS summary_html, level, date, "
    f"category_name, {HT} AS hashtags"
)

# Column jobs
WITH_LEVEL_NUM_SQL = f"SELECT id, level, {LN} AS level_num FROM lore_records"
WITH_LEVEL_KEY_SQL = f"SELECT id, level, {LK} AS level_key FROM lore_records"
WITH_YEAR_SQL = f"SELECT id, date, {YR} AS year FROM lore_records"
WITH_HASHTAGS_SQL = (
    f"SELECT id, {HT} AS hashtags, array_to_string({HT}, ' ') AS hashtag_text FROM lore_records"
)
ESCAPE_TEXT_SQL = (
    f"SELECT id, {_esc('title')} AS title_html, {_esc('summary')} AS summary_html, "
    f"{_esc('body')} AS body_html, {_esc('category_name')} AS category_name_html FROM lore_records"
)
ENRICH_RECORDS_SQL = f"SELECT {RECORD_COLS}, {LN} AS level_num, {YR} AS year FROM lore_records"

# Browsing
FILTER_CATEGORY_SQL = f"SELECT {RECORD_COLS} FROM lore_records WHERE category_id = {LARGEST_CATEGORY}"
FILTER_LEVEL_SQL = (
    f"SELECT id, level, {LN} AS level_num, category_id FROM lore_records WHERE {LN} = {LEVEL}"
)
FILTER_CLASSIFIED_SQL = f"SELECT id, level, {LN} AS level_num FROM lore_records WHERE {LN} >= 4"
BROWSE_SQL = (
    f"SELECT id, category_id, {LN} AS level_num, row_number() OVER (ORDER BY {ORD}) AS rank "
    f"FROM lore_records WHERE category_id = {LARGEST_CATEGORY} AND {LN} = {LEVEL}"
)
BROWSE_PAGE_SQL = (
    f"SELECT id, row_number() OVER (ORDER BY {ORD}) AS rank, {CARD}, "
    f"id IN ({USER_MARKS}) AS is_bookmarked "
    f"FROM lore_records WHERE category_id = {LARGEST_CATEGORY} AND {LN} = {LEVEL}"
)
RECORD_CARDS_SQL = (
    f"SELECT id, {_esc('title')} AS title_html, {_esc('summary')} AS summary_html, level, "
    f"{LK} AS level_key, date, {HT} AS hashtags, category_name FROM lore_records"
)
RECORD_DETAILS_SQL = (
    "SELECT id, title, summary, body, level, date, category_name, tags FROM lore_records "
    "WHERE id IN (SELECT record_id FROM star_toggles WHERE record_id IS NOT NULL)"
)
TAG_COUNTS_SQL = (
    "SELECT tag, count(*) AS records FROM (SELECT DISTINCT id, unnest(tags) AS tag "
    "FROM lore_records) WHERE tag IS NOT NULL GROUP BY tag"
)

# Search
SEARCH_RECORDS_SQL = (
    f"SELECT id, row_number() OVER (ORDER BY {ORD}) AS rank FROM lore_records "
    f"WHERE {QUERY} <> '' AND {fill(MATCH_SQL, q=QUERY)}"
)
SEARCH_PAGE_SQL = (
    f"SELECT id, row_number() OVER (ORDER BY {ORD}) AS rank, {CARD}, "
    f"id IN ({USER_MARKS}) AS is_bookmarked FROM lore_records "
    f"WHERE {QUERY} <> '' AND {fill(MATCH_SQL, q=QUERY)}"
)
_LOG = f"SELECT search_id, user_id, {fill(NORMALIZE_SQL, c='query')} AS q FROM search_log"
SEARCH_LOG_REPLAY_SQL = (
    f"WITH l AS ({_LOG}) SELECT l.search_id, l.user_id, r.id FROM l JOIN lore_records r "
    f"ON l.q <> '' AND {fill(MATCH_SQL, q='l.q')}"
)
ZERO_RESULT_SEARCHES_SQL = (
    f"WITH l AS ({_LOG}) SELECT q, count(*) AS searches, count(DISTINCT user_id) AS users "
    "FROM l WHERE q <> '' AND NOT EXISTS (SELECT 1 FROM lore_records r WHERE "
    f"{fill(MATCH_SQL, q='l.q')}) GROUP BY q"
)
SEARCH_LOG_HIT_COUNTS_SQL = (
    f"WITH l AS ({_LOG}), d AS (SELECT DISTINCT q FROM l WHERE q <> ''), "
    f"h AS (SELECT d.q, count(*) AS hits FROM d JOIN lore_records r ON {fill(MATCH_SQL, q='d.q')} "
    "GROUP BY d.q) "
    "SELECT l.search_id, l.user_id, l.q, CAST(coalesce(h.hits, 0) AS BIGINT) AS hits "
    "FROM l LEFT JOIN h ON l.q = h.q"
)
_LOG_DAYS = (
    f"SELECT user_id, CAST(ts AS DATE) AS day, {fill(NORMALIZE_SQL, c='query')} AS q FROM search_log"
)
SEARCH_TERM_TRENDS_SQL = (
    f"WITH l AS ({_LOG_DAYS}), d AS (SELECT DISTINCT q FROM l WHERE q <> ''), "
    f"h AS (SELECT d.q, count(*) AS hits FROM d JOIN lore_records r ON {fill(MATCH_SQL, q='d.q')} "
    "GROUP BY d.q) "
    "SELECT l.q, l.day, count(*) AS searches, count(DISTINCT l.user_id) AS users, "
    "CAST(coalesce(max(h.hits), 0) AS BIGINT) AS hits "
    "FROM l LEFT JOIN h ON l.q = h.q WHERE l.q <> '' GROUP BY l.q, l.day"
)

# Summaries
CATALOG_STATS_SQL = (
    "SELECT (SELECT count(*) FROM lore_records) AS records, "
    "(SELECT count(*) FROM lore_categories) AS categories"
)
_HIST = (
    "SELECT b.level_num, CAST(coalesce(c.n, 0) AS BIGINT) AS n "
    "FROM (SELECT CAST(range AS BIGINT) AS level_num FROM range(1, 6)) b "
    f"LEFT JOIN (SELECT {LN} AS level_num, count(*) AS n FROM lore_records GROUP BY 1) c "
    "ON b.level_num = c.level_num"
)
LEVEL_HISTOGRAM_SQL = _HIST
LEVEL_BARS_SQL = (
    f"SELECT level_num, n, n / greatest(max(n) OVER (), 1) * 100.0 AS pct FROM ({_HIST})"
)
_COUNTS = "SELECT category_id, count(*) AS n FROM lore_records GROUP BY category_id"
CATEGORY_COUNTS_SQL = (
    "SELECT c.category_id, c.category_name, c.category_pos, CAST(coalesce(r.n, 0) AS BIGINT) AS n "
    f"FROM lore_categories c LEFT JOIN ({_COUNTS}) r ON c.category_id = r.category_id"
)
CATEGORY_ICON_LOOKUP_SQL = (
    "SELECT c.category_id, c.category_name, c.category_pos, coalesce(i.icon, '◈') AS icon "
    "FROM lore_categories c LEFT JOIN category_icons i ON c.category_id = i.category_id"
)
CATEGORY_OVERVIEW_SQL = (
    f"SELECT c.category_id, c.category_pos, {_esc('c.category_name')} AS category_name_html, "
    "coalesce(i.icon, '◈') AS icon, CAST(coalesce(r.n, 0) AS BIGINT) AS n "
    "FROM lore_categories c LEFT JOIN category_icons i ON c.category_id = i.category_id "
    f"LEFT JOIN ({_COUNTS}) r ON c.category_id = r.category_id"
)
_TOP = (
    f"SELECT id, level_num, rank FROM (SELECT id, {LN} AS level_num, "
    f"row_number() OVER (ORDER BY {LN} DESC, {ORD}) AS rank FROM lore_records "
    f"WHERE {LN} >= 4) WHERE rank <= 6"
)
TOP_CLASSIFIED_SQL = _TOP
TOP_CLASSIFIED_CARDS_SQL = (
    f"SELECT t.rank, t.id, t.level_num, {CARD}, t.id IN ({USER_MARKS}) AS is_bookmarked "
    f"FROM ({_TOP}) t JOIN lore_records r ON r.id = t.id"
)

# Timeline
DATED_RECORDS_SQL = f"SELECT id, date, {YR} AS year FROM lore_records WHERE {YR} IS NOT NULL"
UNDATED_RECORDS_SQL = f"SELECT id, date FROM lore_records WHERE {YR} IS NULL"
TIMELINE_SQL = (
    f"SELECT id, {YR} AS year, row_number() OVER (ORDER BY {YR} ASC NULLS LAST, {ORD}) AS rank "
    "FROM lore_records"
)
TIMELINE_POSITIONS_SQL = (
    "SELECT id, CASE WHEN year IS NOT NULL THEN 'dated' ELSE 'undated' END AS section, year, "
    "position, CASE WHEN position % 2 = 0 THEN 'left' ELSE 'right' END AS side FROM "
    f"(SELECT id, {YR} AS year, row_number() OVER (PARTITION BY {YR} IS NULL "
    f"ORDER BY {YR}, {ORD}) - 1 AS position FROM lore_records)"
)

# Related records
_RELATED_ONE = (
    f"WITH s AS (SELECT id AS sid, tags AS stags FROM lore_records WHERE id = {FIRST_TAGGED}) "
    "SELECT related_id, rank FROM (SELECT r.id AS related_id, "
    f"row_number() OVER (ORDER BY r.category_pos, r.record_pos) AS rank FROM lore_records r, s "
    "WHERE r.id <> s.sid AND list_has_any(r.tags, s.stags)) WHERE rank <= 4"
)
RELATED_RECORDS_SQL = _RELATED_ONE
_RELATED_ALL = (
    "WITH t AS (SELECT id, title, category_name, category_pos, record_pos, tags FROM lore_records "
    "WHERE len(tags) > 0) SELECT * FROM (SELECT a.id, b.id AS related_id, "
    "row_number() OVER (PARTITION BY a.id ORDER BY b.category_pos, b.record_pos) AS rank, "
    "b.title AS related_title, b.category_name AS related_category_name "
    "FROM t a JOIN t b ON a.id <> b.id AND list_has_any(a.tags, b.tags)) WHERE rank <= 4"
)
RELATED_ALL_SQL = f"SELECT id, related_id, rank FROM ({_RELATED_ALL})"
RELATED_CARDS_SQL = (
    f"SELECT id, rank, related_id, related_title, related_category_name FROM ({_RELATED_ALL})"
)
RECORD_DETAIL_PAGE_SQL = (
    f"SELECT r.id, r.title, {_esc('r.body')} AS body_html, r.level, {LK} AS level_key, r.date, "
    f"r.category_name, {HT} AS hashtags, r.id IN ({USER_MARKS}) AS is_bookmarked, "
    f"coalesce((SELECT list(related_id ORDER BY rank) FROM ({_RELATED_ONE})), []::VARCHAR[]) "
    f"AS related_ids FROM lore_records r WHERE r.id = {FIRST_TAGGED}"
)

# Ring map
MAP_NODES_SQL = (
    "SELECT m.node_type, r.id, r.title, r.category_id, row_number() OVER "
    "(ORDER BY m.ring_order, m.node_type, r.category_pos, r.record_pos) - 1 AS node_pos "
    "FROM lore_records r JOIN map_rings m ON r.category_id = m.category_id"
)
RING_LAYOUT_SQL = (
    "SELECT node_type, id, i, n, center_x + radius * cos(i / n * 2.0 * pi() + phase) AS x, "
    "center_y + radius * sin(i / n * 2.0 * pi() + phase) AS y FROM (SELECT m.node_type, "
    "m.radius, m.phase, m.center_x, m.center_y, r.id, row_number() OVER (PARTITION BY "
    "m.node_type ORDER BY r.category_pos, r.record_pos) - 1 AS i, count(*) OVER (PARTITION BY "
    "m.node_type) AS n FROM lore_records r JOIN map_rings m ON r.category_id = m.category_id)"
)
MAP_NODE_DETAILS_SQL = (
    "SELECT m.node_type, r.id, r.title, r.summary, r.body, r.level, r.date, r.tags, "
    "r.category_name FROM lore_records r JOIN map_rings m ON r.category_id = m.category_id"
)

# Bookmarks
CLEAN_TOGGLE_LOG_SQL = (
    "SELECT DISTINCT user_id, seq, record_id, ts FROM star_toggles WHERE record_id IS NOT NULL"
)
APPLY_TOGGLES_SQL = MARKS
TOGGLE_STATES_SQL = (
    "SELECT user_id, seq, record_id, row_number() OVER (PARTITION BY user_id, record_id "
    "ORDER BY seq) % 2 = 1 AS bookmarked FROM (SELECT DISTINCT user_id, seq, record_id "
    "FROM star_toggles WHERE record_id IS NOT NULL)"
)
BOOKMARK_COUNTS_SQL = (
    "SELECT user_id, CAST(sum(CASE WHEN n % 2 = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n "
    f"FROM ({PAIRS}) GROUP BY user_id"
)
UNKNOWN_BOOKMARKS_SQL = (
    f"SELECT user_id, record_id, added_seq FROM ({MARKS}) m "
    "WHERE NOT EXISTS (SELECT 1 FROM lore_records r WHERE r.id = m.record_id)"
)
BOOKMARKED_RECORDS_SQL = (
    "SELECT m.user_id, r.id, r.title, r.category_id, row_number() OVER (PARTITION BY m.user_id "
    f"ORDER BY r.category_pos, r.record_pos) AS rank FROM ({MARKS}) m "
    "JOIN lore_records r ON r.id = m.record_id"
)
USER_ACTIVITY_SQL = (
    "WITH s AS (SELECT user_id, record_id, CAST(ts AS DATE) AS day, row_number() OVER "
    "(PARTITION BY user_id, record_id ORDER BY seq) % 2 = 1 AS is_on FROM (SELECT DISTINCT "
    "user_id, seq, record_id, ts FROM star_toggles WHERE record_id IS NOT NULL)), "
    "d AS (SELECT user_id, day, count(*) AS clicks, count(DISTINCT record_id) AS records, "
    "sum(CASE WHEN is_on THEN 1 ELSE 0 END) AS added, "
    "sum(CASE WHEN is_on THEN 0 ELSE 1 END) AS removed FROM s GROUP BY user_id, day) "
    "SELECT user_id, day, CAST(clicks AS BIGINT) AS clicks, CAST(records AS BIGINT) AS records, "
    "CAST(added AS BIGINT) AS added, CAST(removed AS BIGINT) AS removed, "
    "CAST(sum(added - removed) OVER (PARTITION BY user_id ORDER BY day) AS BIGINT) AS bookmarks "
    "FROM d"
)
RECORD_POPULARITY_SQL = (
    "SELECT r.id, CAST(coalesce(m.n, 0) AS BIGINT) AS bookmarked_by FROM lore_records r "
    f"LEFT JOIN (SELECT record_id, count(*) AS n FROM ({MARKS}) GROUP BY record_id) m "
    "ON m.record_id = r.id"
)
WITH_BOOKMARK_FLAG_SQL = f"SELECT id, id IN ({USER_MARKS}) AS is_bookmarked FROM lore_records"
BOOKMARKS_PAGE_SQL = (
    f"SELECT id, row_number() OVER (ORDER BY {ORD}) AS rank, {CARD} FROM lore_records "
    f"WHERE id IN ({USER_MARKS})"
)
_FIGURES = (
    "(SELECT count(*) FROM lore_records) AS records, "
    "(SELECT count(*) FROM lore_categories) AS categories, "
    f"(SELECT count(*) FROM lore_records WHERE {LN} >= 4) AS classified"
)
DASHBOARD_SQL = f"SELECT {_FIGURES}, (SELECT count(*) FROM ({USER_MARKS})) AS bookmarks"
DASHBOARD_ALL_USERS_SQL = f"SELECT user_id, {_FIGURES}, n AS bookmarks FROM ({BOOKMARK_COUNTS_SQL})"
WRITE_BOOKMARKS_SQL = (
    "SELECT user_id, coalesce(to_json(list(record_id ORDER BY last_seq) FILTER (WHERE n % 2 = 1)), "
    f"'[]') AS payload FROM ({PAIRS}) GROUP BY user_id"
)

# Stored bookmark lists: the distinct string ids of each usable payload.
_STORED = (
    "WITH v AS (SELECT user_id, payload FROM shelf_snapshots WHERE coalesce(CASE WHEN "
    "json_valid(payload) THEN json_type(payload) = 'ARRAY' END, false)), "
    "e AS (SELECT user_id, payload, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i FROM v), "
    "s AS (SELECT user_id, i, json_extract_string(payload, '$[' || i || ']') AS record_id "
    "FROM e WHERE json_type(payload, '$[' || i || ']') = 'VARCHAR'), "
    "stored AS (SELECT user_id, record_id, min(i) AS pos FROM s GROUP BY user_id, record_id)"
)
READ_BOOKMARKS_SQL = (
    f"{_STORED} SELECT user_id, record_id, row_number() OVER (PARTITION BY user_id "
    "ORDER BY pos) AS position FROM stored"
)
INVALID_BOOKMARK_PAYLOADS_SQL = (
    "SELECT user_id, payload, saved_at FROM shelf_snapshots WHERE NOT coalesce(CASE WHEN "
    "json_valid(payload) THEN json_type(payload) = 'ARRAY' END, false)"
)
REFRESH_BOOKMARK_SNAPSHOTS_SQL = (
    f"{_STORED}, p AS ({PAIRS}), "
    "m AS (SELECT coalesce(s.user_id, p.user_id) AS user_id, "
    "coalesce(s.record_id, p.record_id) AS record_id, s.pos, coalesce(p.n, 0) AS n, p.last_seq "
    "FROM stored s FULL JOIN p ON s.user_id = p.user_id AND s.record_id = p.record_id), "
    "lists AS (SELECT user_id, list(record_id ORDER BY (n > 0), "
    "CASE WHEN n = 0 THEN pos ELSE last_seq END, record_id) "
    "FILTER (WHERE (n + CAST(pos IS NOT NULL AS INTEGER)) % 2 = 1) AS ids FROM m GROUP BY user_id), "
    "u AS (SELECT user_id FROM shelf_snapshots UNION "
    "SELECT user_id FROM star_toggles WHERE record_id IS NOT NULL) "
    "SELECT u.user_id, coalesce(to_json(l.ids), '[]') AS payload "
    "FROM u LEFT JOIN lists l ON u.user_id = l.user_id"
)

# Raw catalog deliveries
_VALID_FILES = (
    "WITH f AS (SELECT DISTINCT file_id, path, received_at, content FROM catalog_files), "
    "v AS (SELECT file_id, path, content FROM f WHERE coalesce(CASE WHEN json_valid(content) "
    "AND json_type(content) = 'OBJECT' THEN json_type(content, '$.categories') = 'ARRAY' END, "
    "false)), "
    "c AS (SELECT file_id, ci, json_extract(content, '$.categories[' || ci || ']') AS cat "
    "FROM (SELECT file_id, content, unnest(range(CAST(json_array_length(content, '$.categories') AS BIGINT))) "
    "AS ci FROM v))"
)
_FLAT = (
    f"{_VALID_FILES}, rr AS (SELECT file_id, ci, cat, unnest(range(CASE WHEN "
    "json_type(cat, '$.records') = 'ARRAY' THEN CAST(json_array_length(cat, '$.records') AS BIGINT) ELSE 0 END)) "
    "AS ri FROM c), "
    "flat AS (SELECT file_id, CAST(ci AS INTEGER) AS category_index, "
    "CAST(ri AS INTEGER) AS record_index, rec ->> 'id' AS id, rec ->> 'title' AS title, "
    "rec ->> 'summary' AS summary, rec ->> 'body' AS body, rec ->> 'level' AS level, "
    "CASE WHEN json_type(rec, '$.tags') = 'ARRAY' THEN CAST(rec -> 'tags' AS VARCHAR[]) END AS tags, "
    "rec ->> 'date' AS date, cat ->> 'id' AS category_id, cat ->> 'name' AS category_name "
    "FROM (SELECT *, json_extract(cat, '$.records[' || ri || ']') AS rec FROM rr))"
)
FLATTEN_RECORDS_SQL = (
    f"{_FLAT} SELECT file_id, category_index, record_index, id, title, summary, body, level, "
    "tags, date, category_id, category_name FROM flat"
)
LIST_CATEGORIES_SQL = (
    f"{_VALID_FILES} SELECT file_id, CAST(ci AS INTEGER) AS category_index, "
    "cat ->> 'id' AS category_id, cat ->> 'name' AS category_name, "
    "CAST(CASE WHEN json_type(cat, '$.records') = 'ARRAY' THEN json_array_length(cat, '$.records') "
    "ELSE 0 END AS BIGINT) AS n_records FROM c"
)
INVALID_CATALOG_FILES_SQL = (
    "SELECT DISTINCT file_id, path, received_at FROM catalog_files WHERE NOT coalesce("
    "CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' "
    "THEN json_type(content, '$.categories') = 'ARRAY' END, false)"
)
DUPLICATE_RECORD_IDS_SQL = (
    f"{_FLAT} SELECT id, count(*) AS copies, count(DISTINCT file_id) AS files FROM flat "
    "WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
)
INGEST_CATALOG_FILES_SQL = (
    f"{_FLAT} SELECT id, title, summary, body, level, tags, date, category_id, category_name, "
    f"file_id, category_index, record_index, {LN} AS level_num, {YR} AS year FROM flat "
    "WHERE id IS NOT NULL AND id IN (SELECT id FROM flat GROUP BY id HAVING count(*) = 1)"
)

_LEVEL_COUNTS = ", ".join(f"count(*) FILTER (level_num = {n}) AS level_{n}" for n in range(1, 6))
CATALOG_COUNTS_SQL = (
    f"SELECT c.category_id, count(r.id) AS records, count(*) FILTER (level_num >= 4) AS classified, {_LEVEL_COUNTS} "
    f"FROM (SELECT DISTINCT category_id FROM ({LIST_CATEGORIES_SQL})) c "
    f"LEFT JOIN ({INGEST_CATALOG_FILES_SQL}) r ON r.category_id IS NOT DISTINCT FROM c.category_id GROUP BY c.category_id"
)
HARMONISE_TAGS_SQL = (
    "WITH t AS (SELECT id, unnest(tags) AS raw, generate_subscripts(tags, 1) AS i FROM lore_records), "
    f"f AS (SELECT id, i, {TRIM_SQL.replace('{c}', 'raw')} AS form, {NORMALIZE_SQL.replace('{c}', 'raw')} AS tag FROM t), "
    "n AS (SELECT tag, form, count(DISTINCT id) AS n FROM f WHERE form <> '' GROUP BY ALL), "
    "s AS (SELECT tag, first(form ORDER BY n DESC, form) AS spelling FROM n GROUP BY tag), "
    "o AS (SELECT id, spelling, min(i) AS i FROM f JOIN s USING (tag) GROUP BY ALL), "
    "l AS (SELECT id, list(spelling ORDER BY i) AS spelled FROM o GROUP BY id) "
    "SELECT * EXCLUDE (spelled) REPLACE (CASE WHEN tags IS NOT NULL THEN coalesce(spelled, []::VARCHAR[]) END AS tags) "
    "FROM lore_records r LEFT JOIN l USING (id)"
)

EXPECTED_SQL = {
    "with_level_num": WITH_LEVEL_NUM_SQL,
    "with_level_key": WITH_LEVEL_KEY_SQL,
    "with_year": WITH_YEAR_SQL,
    "with_hashtags": WITH_HASHTAGS_SQL,
    "escape_text": ESCAPE_TEXT_SQL,
    "enrich_records": ENRICH_RECORDS_SQL,
    "filter_category": FILTER_CATEGORY_SQL,
    "filter_level": FILTER_LEVEL_SQL,
    "filter_classified": FILTER_CLASSIFIED_SQL,
    "browse": BROWSE_SQL,
    "browse_page": BROWSE_PAGE_SQL,
    "record_cards": RECORD_CARDS_SQL,
    "record_details": RECORD_DETAILS_SQL,
    "tag_counts": TAG_COUNTS_SQL,
    "record_popularity": RECORD_POPULARITY_SQL,
    "zero_result_searches": ZERO_RESULT_SEARCHES_SQL,
    "search_term_trends": SEARCH_TERM_TRENDS_SQL,
    "user_activity": USER_ACTIVITY_SQL,
    "search_records": SEARCH_RECORDS_SQL,
    "search_page": SEARCH_PAGE_SQL,
    "search_log_replay": SEARCH_LOG_REPLAY_SQL,
    "search_log_hit_counts": SEARCH_LOG_HIT_COUNTS_SQL,
    "catalog_stats": CATALOG_STATS_SQL,
    "level_histogram": LEVEL_HISTOGRAM_SQL,
    "level_bars": LEVEL_BARS_SQL,
    "category_counts": CATEGORY_COUNTS_SQL,
    "category_icon_lookup": CATEGORY_ICON_LOOKUP_SQL,
    "category_overview": CATEGORY_OVERVIEW_SQL,
    "top_classified": TOP_CLASSIFIED_SQL,
    "top_classified_cards": TOP_CLASSIFIED_CARDS_SQL,
    "dated_records": DATED_RECORDS_SQL,
    "undated_records": UNDATED_RECORDS_SQL,
    "timeline": TIMELINE_SQL,
    "timeline_positions": TIMELINE_POSITIONS_SQL,
    "related_records": RELATED_RECORDS_SQL,
    "related_all": RELATED_ALL_SQL,
    "related_cards": RELATED_CARDS_SQL,
    "record_detail_page": RECORD_DETAIL_PAGE_SQL,
    "map_nodes": MAP_NODES_SQL,
    "ring_layout": RING_LAYOUT_SQL,
    "map_node_details": MAP_NODE_DETAILS_SQL,
    "clean_toggle_log": CLEAN_TOGGLE_LOG_SQL,
    "apply_toggles": APPLY_TOGGLES_SQL,
    "toggle_states": TOGGLE_STATES_SQL,
    "bookmark_counts": BOOKMARK_COUNTS_SQL,
    "unknown_bookmarks": UNKNOWN_BOOKMARKS_SQL,
    "bookmarked_records": BOOKMARKED_RECORDS_SQL,
    "with_bookmark_flag": WITH_BOOKMARK_FLAG_SQL,
    "bookmarks_page": BOOKMARKS_PAGE_SQL,
    "dashboard": DASHBOARD_SQL,
    "dashboard_all_users": DASHBOARD_ALL_USERS_SQL,
    "write_bookmarks": WRITE_BOOKMARKS_SQL,
    "read_bookmarks": READ_BOOKMARKS_SQL,
    "invalid_bookmark_payloads": INVALID_BOOKMARK_PAYLOADS_SQL,
    "refresh_bookmark_snapshots": REFRESH_BOOKMARK_SNAPSHOTS_SQL,
    "flatten_records": FLATTEN_RECORDS_SQL,
    "list_categories": LIST_CATEGORIES_SQL,
    "invalid_catalog_files": INVALID_CATALOG_FILES_SQL,
    "duplicate_record_ids": DUPLICATE_RECORD_IDS_SQL,
    "ingest_catalog_files": INGEST_CATALOG_FILES_SQL,
    # The streaming jobs end in the same tables as their batch counterparts.
    "stream_bookmark_state": APPLY_TOGGLES_SQL,
    "stream_bookmark_counts": BOOKMARK_COUNTS_SQL,
    "stream_toggle_states": TOGGLE_STATES_SQL,
    "ingest_catalog_stream": INGEST_CATALOG_FILES_SQL,
    "stream_catalog_counts": CATALOG_COUNTS_SQL,
    "harmonise_tags": HARMONISE_TAGS_SQL,
}
