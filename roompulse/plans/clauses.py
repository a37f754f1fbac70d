"""Common table expressions (CTEs) shared by the reference SQL queries."""

# Defines `lines` (every crawl line with its status) and `observations` (the valid lines).
OBSERVATIONS = r"""
objects AS (
    SELECT *, date_trunc('minute', arrived_at) + INTERVAL 1 MINUTE AS batch_ts,
           CASE WHEN json_valid(line) THEN IF(json_type(line) = 'OBJECT', line, NULL) END AS doc
    FROM heat_lines),
fields AS (
    SELECT *, doc ->> 'cate' AS cate, doc ->> 'name' AS name,
           try_cast(trunc(try_cast(replace(doc ->> 'hot', ',', '') AS DECIMAL(38, 18))) AS BIGINT)
               AS hot
    FROM objects),
lines AS (
    SELECT *, CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                   WHEN doc IS NULL THEN 'malformed'
                   WHEN cate IS NULL THEN 'no_cate'
                   WHEN hot IS NULL THEN 'bad_hot'
                   ELSE 'valid' END AS status
    FROM fields),
observations AS (SELECT * FROM lines WHERE status = 'valid')"""

# Defines `observations` from `heat_history` instead of the raw feed.
ARCHIVED_OBSERVATIONS = """
observations AS (
    SELECT date_trunc('minute', arrived_at) + INTERVAL 1 MINUTE AS batch_ts, cate, name, hot
    FROM heat_history WHERE cate IS NOT NULL AND hot IS NOT NULL)"""

# Defines `totals` and `category_board`. Requires `observations`.
CATEGORY_BOARD = """
totals AS (
    SELECT batch_ts, cate, count(*) AS observations, sum(hot)::BIGINT AS hot
    FROM observations GROUP BY ALL),
category_board AS (
    SELECT batch_ts, row_number() OVER (PARTITION BY batch_ts ORDER BY hot DESC, cate)::INT AS pos,
           cate, hot
    FROM totals QUALIFY pos <= 10)"""

# Defines `host_lists`, `collapsed` (full leaderboards) and `host_board`. Requires `observations`.
HOST_BOARD = """
host_lists AS (
    SELECT batch_ts, cate, row_number() OVER hottest AS pos, name, hot,
           name IS DISTINCT FROM lag(name) OVER hottest AS is_new
    FROM observations WHERE name IS NOT NULL
    WINDOW hottest AS (PARTITION BY batch_ts, cate ORDER BY hot DESC, name)),
collapsed AS (
    SELECT batch_ts, cate, row_number() OVER (PARTITION BY batch_ts, cate ORDER BY pos) AS pos,
           name AS host, hot
    FROM host_lists WHERE is_new),
host_board AS (SELECT batch_ts, cate, pos::INT AS pos, host, hot FROM collapsed WHERE pos <= 10)"""


def entries(docs_table: str = "room_docs") -> str:
    """Build the `entries` (one row per friend entry) and distinct `links` CTEs, with IDs as stored."""
    return f"""
entries AS (
    SELECT doc_seq, rid, pos::INT AS pos, friend.rid AS friend_rid, friend.name, friend.is_mutual
    FROM (SELECT doc_seq, rid, generate_subscripts(anchor_friends, 1) AS pos,
                 unnest(anchor_friends) AS friend
          FROM {docs_table} WHERE rid IS NOT NULL)
    WHERE friend.rid IS NOT NULL),
links AS (SELECT DISTINCT rid, friend_rid FROM entries WHERE rid <> friend_rid)"""


UNSIGNED_RID = "IF(rid < 0, rid + 4294967296, rid)"


def graph(docs_table: str = "room_docs") -> str:
    """Build the friend graph CTEs: `edges`, `vertices`, `names`, `arcs` and `adjacent`.

    `arcs` (directed) and `adjacent` (undirected) exclude self-loops and duplicate edges.
    """
    return f"""{entries(docs_table)},
rooms AS (SELECT {UNSIGNED_RID} AS id FROM {docs_table} WHERE rid IS NOT NULL),
edges AS (SELECT doc_seq, pos, {UNSIGNED_RID} AS src, friend_rid AS dst, name FROM entries),
vertices AS (SELECT id FROM rooms UNION SELECT dst FROM edges),
names AS (
    SELECT dst AS id, name, doc_seq FROM edges
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY doc_seq, pos) = 1),
arcs AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
adjacent AS (SELECT src, dst FROM arcs UNION SELECT dst, src FROM arcs)"""


def pagerank_sql(
    iterations: int, reset_prob: float, weights_sql: str = "SELECT id, 1 FROM vertices"
) -> str:
    """Build the PageRank CTEs over `edges`: final `scores`, and `ranks` normalized to a mean of 1."""
    return f"""
weights(id, weight) AS ({weights_sql}),
shares AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges),
scores AS (
    WITH RECURSIVE steps(step, id, score) AS (
        SELECT 0, id, weight::DOUBLE FROM weights
        UNION ALL
        SELECT step + 1, id,
               {reset_prob}::DOUBLE * weight + (1 - {reset_prob}::DOUBLE) * coalesce(received, 0)
        FROM steps JOIN weights USING (id)
        LEFT JOIN (SELECT dst AS id, sum(score * share) AS received
                   FROM steps JOIN shares ON id = src GROUP BY dst) USING (id)
        WHERE step < {iterations})
    SELECT id, score FROM steps WHERE step = {iterations}),
ranks AS (SELECT id, IF(score = 0, 0, score / avg(score) OVER ()) AS rank FROM scores)"""


ENTRIES = entries()
GRAPH = graph()
RANKS = pagerank_sql(3, 0.001)

# Defines `categories`: the most frequently observed category of each room.
PRIMARY_CATEGORIES = """
categories AS (
    SELECT rid, cate FROM heat_history WHERE rid IS NOT NULL AND cate IS NOT NULL
    GROUP BY rid, cate
    QUALIFY row_number() OVER (PARTITION BY rid ORDER BY count(*) DESC, cate) = 1)"""

# Defines each room's `last_stored` and `last_fetched` document and merges them into `current_docs`.
CURRENT_DOCUMENTS = """
last_stored AS (
    SELECT * FROM room_docs WHERE rid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rid ORDER BY doc_seq DESC) = 1),
last_fetched AS (
    SELECT * FROM room_recrawls WHERE rid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rid ORDER BY crawled_at DESC, fetch_id DESC) = 1),
current_docs AS (
    SELECT fetch_id AS doc_seq, rid, name, anchor_friends, true AS fetched
    FROM last_fetched WHERE closed IS NOT TRUE
    UNION ALL
    SELECT doc_seq, rid, name, anchor_friends, false
    FROM last_stored ANTI JOIN last_fetched USING (rid))"""
