"""Schemas of the input tables.

A *feed* is one ranked list. A *run* is one capture of a feed, keyed by ``(feed_id, run_ts)``. All timestamps are
timezone-naive and in scheduler time (UTC), except ``page_time``, which is the local time shown on the page.
"""

RUN_KEY = ("feed_id", "run_ts")

FEEDS = "feed_id bigint, url string, area string, category string"

RANKING_PAGES = (
    "capture_id bigint, feed_id bigint, run_ts timestamp_ntz, attempt int, fetched_at timestamp_ntz, "
    "html string"
)

SNAPSHOT_FILES = "file_id bigint, feed_id bigint, file_path string, arrived_at timestamp_ntz, file_text string"

HISTORY = (
    "feed_id bigint, run_ts timestamp_ntz, page_time timestamp_ntz, rank_num int, title string, "
    "hour_key string, loaded_at timestamp_ntz"
)

OLD_HISTORY = "feed_id bigint, time timestamp_ntz, rank int, title string, hour string"

RESULT_FILES = "file_id bigint, feed_id bigint, file_path string, written_at timestamp_ntz, file_text string"

MESSAGE_LOG = (
    "topic string, partition_id bigint, msg_offset bigint, appended_at timestamp_ntz, feed_id bigint, "
    "msg_key binary, msg_value binary"
)

CONSUMER_COMMITS = (
    "commit_id bigint, group_name string, topic string, partition_id bigint, next_offset bigint, "
    "committed_at timestamp_ntz"
)

INPUT_TABLES = {
    "feeds": FEEDS,
    "ranking_pages": RANKING_PAGES,
    "snapshot_files": SNAPSHOT_FILES,
    "topic_history": HISTORY,
    "single_feed_history": OLD_HISTORY,
    "result_files": RESULT_FILES,
    "message_log": MESSAGE_LOG,
    "consumer_commits": CONSUMER_COMMITS,
}
