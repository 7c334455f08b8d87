"""DuckDB SQL equivalents of the queries in ``steps``."""

from reelmood.plans.results_sql import overall_means, scored
from reelmood.plans.reviews_sql import models
from reelmood.plans.streams_sql import scored_messages_ctes

scored_movies_ctes = scored("movies")

READ_TOPIC = (
    "SELECT 'raw' AS topic, message_id, sent_at, msg_key, msg_value FROM raw_messages"
)
WRITE_TOPIC = "SELECT CAST(NULL AS VARCHAR) AS msg_key, msg_value FROM raw_messages"
FILTER_OK_PAGES = (
    "SELECT url, fetch_id, fetched_at, html FROM crawl_pages WHERE status = 200"
)
FILTER_REVIEWED = "SELECT * FROM movies WHERE len(reviews) > 0"
FILTER_SCORED = (
    f"WITH {scored_movies_ctes} SELECT movie_id, score, sentiment_score FROM scored"
)
FILTER_KNOWN_YEAR = f"WITH {scored_movies_ctes} SELECT movie_id, year, sentiment_score FROM scored WHERE year > 0"
EXPLODE_GENRES = f"WITH {scored_movies_ctes} SELECT movie_id, unnest(genres) AS genre, sentiment_score FROM scored"
EXPLODE_ACTORS = f"WITH {scored_movies_ctes} SELECT movie_id, unnest(actors) AS actor, sentiment_score FROM scored"
STREAM_RUNNING_TOTALS = f"WITH {scored_messages_ctes} {overall_means}"

FILTER_KNOWN_DIRECTOR = f"""
    WITH {scored_movies_ctes}
    SELECT movie_id, director, sentiment_score FROM scored WHERE director IS NOT NULL"""

STREAM_RUNNING_MEAN = f"""
    WITH {scored_messages_ctes}
    SELECT genre, count(*) AS credits, count(*) AS scored, CAST(sum(sentiment_score) AS BIGINT) AS score_sum,
           CAST(sum(sentiment_score) // count(*) AS INTEGER) AS value
    FROM (SELECT unnest(genres) AS genre, sentiment_score FROM scored) GROUP BY genre"""

MODEL_ROUNDTRIP = f"""
    WITH {models}
    SELECT term, idf, weight, intercept FROM model_terms JOIN models USING (model_id, age) WHERE age = 1"""
