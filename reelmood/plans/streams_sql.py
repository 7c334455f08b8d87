"""DuckDB reference SQL for the final output of the exact queries in ``streams``. Lowercase names are SQL fragments."""

from reelmood.plans.messages_sql import classified_movies_ctes, raw_documents_ctes
from reelmood.plans.results_sql import actor_leaderboard, all_results, score, scored
from reelmood.plans.reviews_sql import build_margin_ctes

scored_messages_ctes = f"{classified_movies_ctes}, {scored('classified')}"
# Defines the ``judged`` CTE: each model's predictions for every valid raw movie that has reviews.
classified_raw_movies_ctes = f"""{raw_documents_ctes},
    raw_movies AS (SELECT message_id, doc_pos, sent_at, unnest(movie) FROM checked WHERE valid),
    raw_reviews AS (
        SELECT * EXCLUDE (reviews), generate_subscripts(reviews, 1) AS position,
               unnest([r.content FOR r IN reviews]) AS content
        FROM raw_movies
    ), {build_margin_ctes("raw_reviews")},
    judged AS (
        SELECT message_id, doc_pos, sent_at, title, genres, score, year, director, actors, model_id, age,
               list(predicted ORDER BY position) AS sentiments, list({{'sentiment': predicted}}) AS reviews
        FROM raw_reviews JOIN margins USING (content) GROUP BY ALL
    )"""

STREAM_CLASSIFY = f"""
    WITH {classified_raw_movies_ctes}
    SELECT message_id, doc_pos, title, year, sentiments FROM judged WHERE age = 1"""

STREAM_MODEL_SWAP = f"""
    WITH {classified_raw_movies_ctes}
    SELECT message_id, doc_pos, model_id, sentiments, {score} AS sentiment_score
    FROM judged
    WHERE age = (SELECT coalesce(min(m.age) FILTER (m.saved_at <= sent_at), max(m.age)) FROM models AS m)"""

STREAM_ALL_RESULTS = f"WITH {scored_messages_ctes} {all_results}"
PROCESS_MOVIE_STREAM = f"WITH {classified_raw_movies_ctes}, {scored('(FROM judged WHERE age = 1)')} {all_results}"
STREAM_LEADERBOARD = f"WITH {scored_messages_ctes} {actor_leaderboard}"
ARCHIVE_STREAM = "SELECT msg_value FROM classified_messages WHERE msg_value IS NOT NULL"

STREAM_RESUME_RESULTS = f"""
    WITH {scored_messages_ctes},
    credits AS (
        SELECT 'genre' AS topic, unnest(genres) AS name, sentiment_score FROM scored
        UNION ALL SELECT 'director', director, sentiment_score FROM scored WHERE director IS NOT NULL
        UNION ALL SELECT 'actors', unnest(actors), sentiment_score FROM scored
        UNION ALL SELECT 'years', CAST(year AS VARCHAR), sentiment_score FROM scored WHERE year > 0
    )
    SELECT topic, name, count(*) AS movies, CAST(sum(sentiment_score) AS BIGINT) AS score_sum,
           CAST(sum(sentiment_score) // count(*) AS INTEGER) AS value
    FROM credits GROUP BY topic, name"""

STREAM_RESULTS_FROM_HISTORY = f"""
    WITH {classified_movies_ctes},
    both_sides AS (
        SELECT true AS is_history, genres, reviews FROM movies
        UNION ALL SELECT false, genres, reviews FROM classified
    ), {scored("both_sides")}
    SELECT genre, count(*) FILTER (is_history) AS history_movies, count(*) FILTER (NOT is_history) AS stream_movies,
           CAST(sum(sentiment_score) AS BIGINT) AS score_sum,
           CAST(sum(sentiment_score) // count(*) AS INTEGER) AS value
    FROM (SELECT *, unnest(genres) AS genre FROM scored) GROUP BY genre"""

STREAM_ROLLING_GENRE_SENTIMENT = f"""
    WITH {scored_messages_ctes},
    credits AS (
        SELECT CAST(make_timestamp(epoch_us(sent_at)) AS DATE) AS day, unnest(genres) AS genre, sentiment_score
        FROM scored
    )
    SELECT window_start, genre, count(*) AS movies, avg(sentiment_score) AS mean_sentiment
    FROM (SELECT *, day - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM credits)
    GROUP BY window_start, genre"""

UPSERT_MOVIES = f"""
    WITH {classified_movies_ctes},
    versions AS (
        SELECT 'stored' AS source, movie_id AS source_id, received_at AS updated_at, * FROM movies
        UNION ALL BY NAME SELECT 'message' AS source, message_id AS source_id, sent_at AS updated_at, * FROM classified
    )
    SELECT title, year, source, source_id, updated_at, gross, score, director,
           CAST(len(reviews) AS INTEGER) AS review_count, {score} AS sentiment_score
    FROM versions WHERE title <> ''
    QUALIFY row_number() OVER (PARTITION BY title, year ORDER BY updated_at DESC, source, source_id DESC) = 1"""

STREAM_TOPIC_HEALTH = f"""
    WITH {raw_documents_ctes}
    SELECT date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start,
           count(DISTINCT message_id) AS messages, count(*) FILTER (value IS NULL) AS unreadable,
           count(doc_pos) AS documents, count(*) FILTER (NOT valid) AS invalid,
           count(*) FILTER (len(movie.reviews) = 0) AS unreviewed, count(*) FILTER (len(movie.reviews) > 0) AS passed
    FROM raw LEFT JOIN checked USING (message_id, sent_at) GROUP BY hour_start"""

REPLAY_ARCHIVE = ARCHIVE_STREAM
STREAM_RESULTS_FROM_LATEST = f"""
    WITH {scored_messages_ctes} SELECT *, (SELECT count(*) FROM scored) AS counted_movies FROM ({all_results})"""
RECOVER_FROM_ARCHIVE = f"""
    WITH {scored_messages_ctes}
    SELECT *, (SELECT count(*) FROM classified) AS stored_movies,
           (SELECT count(msg_value) FROM checked WHERE NOT valid) AS rejected_lines
    FROM ({all_results})"""
