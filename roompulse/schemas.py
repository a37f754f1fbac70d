"""Schemas for the crawl data. All readers use an explicit schema instead of schema inference."""

FRIEND_LIST = (
    "array<struct<rid: bigint, name: string, avatar: string, is_mutual: boolean>>"
)

HEAT_LINES = "file_id bigint, line_no bigint, arrived_at timestamp_ntz, line string"

HEAT_HISTORY = (
    "cate string, name string, hot bigint, rid bigint, "
    "crawled_at timestamp_ntz, arrived_at timestamp_ntz"
)

ROOM_DOCS = f"doc_seq bigint, rid bigint, name string, anchor_friends {FRIEND_LIST}"

ROOM_RECRAWLS = (
    f"fetch_id bigint, rid bigint, name string, anchor_friends {FRIEND_LIST}, closed boolean, "
    "crawled_at timestamp_ntz, arrived_at timestamp_ntz"
)

# Room documents with the field names that the crawler uses in its document store.
CAMEL_CASE_ROOM_DOCS = (
    "doc_seq bigint, rid bigint, name string, "
    "anchorFriends array<struct<rid: bigint, name: string, avatar: string, isMutual: boolean>>"
)
