"""Declared schemas of the service's tables, as DDL strings."""

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
MOVIES = "movie_id bigint, title string, category string"
MESSAGES = (
    "partition_id bigint, msg_offset bigint, arrived_at timestamp, payload binary"
)
LINES = "file_name string, line_no bigint, line_text string"
WINDOW_COUNTS = (
    "window_start timestamp, window_end timestamp, movie_id bigint, click_count bigint"
)
RANKING_HISTORY = f"batch_id bigint, {WINDOW_COUNTS}"
PACKED_STORE = "row_key string, packed string"
TYPED_STORE = (
    "user_id bigint, rec_count int, "
    "recs array<struct<rec_rank: int, movie_id: bigint, title: string, score: float>>"
)
REQUESTS = "request_id bigint, user_key string, requested_at timestamp"
CANDIDATE_LISTS = "user_id bigint, recs array<struct<movie_id: bigint, score: float>>"
USER_VECTORS = "user_id bigint, features array<float>"
MOVIE_VECTORS = "movie_id bigint, features array<float>"

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "click_messages": MESSAGES,
    "click_log_lines": LINES,
    "rating_lines": LINES,
    "movie_lines": LINES,
    "ranking_history": RANKING_HISTORY,
    "rec_store": PACKED_STORE,
    "rec_requests": REQUESTS,
    "candidate_lists": CANDIDATE_LISTS,
    "user_vectors": USER_VECTORS,
    "movie_vectors": MOVIE_VECTORS,
}
