"""Declared schemas.  Nothing in the library infers a schema unless asked to."""

from pyspark.sql import types as T

S, L, D, TS, I, B, DB = (T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType(),
                          T.IntegerType(), T.BooleanType(), T.DoubleType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Warehouse posts and authors, one row per delivery.
POSTS = _struct(("id", L), ("author_id", L), ("created_at", TS), ("text", S), ("lang", S), ("ingest_date", D))
AUTHORS = _struct(("id", L), ("name", S), ("username", S), ("description", S), ("ingest_date", D))

# The four columns that identify a post version.
POST_KEY = ("id", "author_id", "created_at", "text")
AUTHOR_COLUMNS = ("id", "name", "username", "description")

# Lake records: ids and times kept as the text the source sent.
LAKE_POST = _struct(("id", S), ("author_id", S), ("created_at", S), ("text", S))
LAKE_AUTHOR = _struct(("id", S), ("name", S), ("username", S), ("description", S))

# One landed JSON line with its file position.
LANDED_LINE = _struct(("path", S), ("ingest_date", D), ("byte_pos", L), ("line", S))

# Fields read from a landed post line; later runs add lang and public_metrics.
POST_LINE_FIELDS = _struct(
    ("id", S), ("author_id", S), ("created_at", S), ("text", S), ("lang", S),
    ("public_metrics", _struct(("like_count", L), ("reply_count", L))),
)
# Fields read from a landed author line; later runs add verified.
AUTHOR_LINE_FIELDS = _struct(("id", S), ("name", S), ("username", S), ("description", S), ("verified", B))

# One fetched search response page.
PAGE_POST = _struct(("id", S), ("author_id", S), ("created_at", S), ("text", S))
PAGE_USER = _struct(("id", S), ("name", S), ("username", S), ("description", S))
SEARCH_PAGE = _struct(
    ("search_id", S), ("query", S), ("page_no", I), ("fetched_at", TS),
    ("data", T.ArrayType(PAGE_POST)),
    ("includes", _struct(("users", T.ArrayType(PAGE_USER)))),
    ("meta", _struct(("next_token", S), ("result_count", I))),
)

# The titles catalogue with its 18 declared columns.
TITLES = _struct(
    ("id", L), ("id_movie", S), ("title", S), ("type", S), ("description", S), ("release_year", DB),
    ("age_certification", S), ("runtime", DB), ("genres", S), ("production_country", S), ("seasons", DB),
    ("imdb_id", S), ("imdb_score", DB), ("imdb_votes", DB), ("tmdb_popularity", DB), ("tmdb_score", DB),
    ("genres_transformed", S), ("production_country_transformed", S),
)

# Declared character limits of the titles text columns (VARCHAR sizes).
TITLES_MAX_LENGTH = {
    "id_movie": 50, "title": 255, "type": 50, "description": 50000, "age_certification": 255,
    "genres": 1000, "production_country": 55, "imdb_id": 50, "genres_transformed": 255,
    "production_country_transformed": 50,
}
TITLES_NOT_NULL = ("id", "id_movie", "title")
TITLES_UNIQUE = ("id", "id_movie")
