"""DuckDB SQL equivalents of the exact queries in ``reports``."""

from reelmood.plans.results_sql import score, scored

ESTABLISHED_LEADERBOARDS = f"""
    WITH {scored("movies")},
    credits AS (
        SELECT 'director' AS role, director AS name, sentiment_score FROM scored
        UNION ALL SELECT 'actor', unnest(list_distinct(actors)), sentiment_score FROM scored
    ),
    careers AS (
        SELECT role, name, count(*) AS movies, sum(sentiment_score) / count(*) AS mean_sentiment
        FROM credits WHERE name <> '' GROUP BY role, name HAVING count(*) >= 5
    )
    SELECT role,
           CAST(row_number() OVER (PARTITION BY role ORDER BY mean_sentiment DESC, movies DESC, name)
                AS INTEGER) AS rank,
           name, movies, mean_sentiment
    FROM careers QUALIFY rank <= 10"""

TOP_MOVIES_PER_GENRE = f"""
    WITH films AS (
        SELECT * FROM movies WHERE title <> ''
        QUALIFY row_number() OVER (PARTITION BY title, year ORDER BY received_at DESC, movie_id DESC) = 1
    ), {scored("films")}
    SELECT genre,
           CAST(row_number() OVER (PARTITION BY genre ORDER BY sentiment_score DESC, len(reviews) DESC, movie_id)
                AS INTEGER) AS rank,
           movie_id, title, year, CAST(len(reviews) AS INTEGER) AS review_count, sentiment_score
    FROM (SELECT *, unnest(list_distinct(genres)) AS genre FROM scored)
    QUALIFY rank <= 10"""

GENRE_YEAR_SENTIMENT = f"""
    WITH {scored("movies")},
    dated AS (SELECT * FROM scored WHERE year > 0),
    listed AS (SELECT *, unnest(list_distinct(genres)) AS genre FROM dated),
    memberships AS (
        SELECT 'genre_year' AS level, genre, year, sentiment_score, score FROM listed
        UNION ALL SELECT 'genre', genre, NULL, sentiment_score, score FROM listed
        UNION ALL SELECT 'year', NULL, year, sentiment_score, score FROM dated
        UNION ALL SELECT 'all', NULL, NULL, sentiment_score, score FROM dated
    )
    SELECT level, genre, year, count(*) AS movies, avg(sentiment_score) AS mean_sentiment,
           avg(score) FILTER (score > 0) AS mean_rating
    FROM memberships GROUP BY level, genre, year"""

RATING_SENTIMENT_GAP = f"""
    WITH {scored("movies")},
    gaps AS (
        SELECT movie_id, title, CAST(len(reviews) AS INTEGER) AS review_count, score, sentiment_score,
               round(score - sentiment_score, 6) AS gap
        FROM scored WHERE len(reviews) >= 5 AND score > 0
    )
    SELECT CAST(row_number() OVER (ORDER BY abs(gap) DESC, review_count DESC, movie_id) AS INTEGER) AS rank, *
    FROM gaps QUALIFY rank <= 100"""

DIRECTOR_CAREER_TREND = f"""
    WITH {scored("movies")}
    SELECT movie_id, director, year, sentiment_score, count(*) OVER earlier AS earlier_movies,
           avg(sentiment_score) OVER earlier AS earlier_mean, max(sentiment_score) OVER earlier AS earlier_best
    FROM scored WHERE year > 0 AND director <> ''
    WINDOW earlier AS (PARTITION BY director ORDER BY year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

DIRECTOR_ACTOR_PAIRS = f"""
    WITH {scored("movies")},
    directed AS (
        SELECT *, avg(sentiment_score) OVER (PARTITION BY director) AS director_mean
        FROM scored WHERE director <> ''
    )
    SELECT director, actor, count(*) AS movies, avg(sentiment_score) AS pair_mean, director_mean
    FROM (SELECT *, unnest(list_distinct(actors)) AS actor FROM directed)
    WHERE actor <> '' GROUP BY director, actor, director_mean HAVING count(*) >= 2"""

BOX_OFFICE_BY_SENTIMENT = f"""
    WITH {scored("movies")}
    SELECT sentiment_score, count(*) AS movies, CAST(sum(budget) AS DECIMAL(38, 0)) AS total_budget,
           CAST(sum(gross) AS DECIMAL(38, 0)) AS total_gross, count(*) FILTER (gross > budget) AS profitable,
           median(gross / budget) AS median_return
    FROM scored WHERE budget > 0 AND gross > 0 GROUP BY sentiment_score"""

FILM_HISTORY = f"""
    WITH moments AS (
        SELECT title, year, received_at,
               {{'gross': gross, 'score': score, 'review_count': CAST(len(reviews) AS INTEGER),
                'sentiment_score': {score}}} AS state
        FROM movies WHERE title <> ''
        QUALIFY row_number() OVER (PARTITION BY title, year, received_at ORDER BY movie_id DESC) = 1
    ), changes AS (
        FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY title, year ORDER BY received_at)
    )
    SELECT title, year, CAST(row_number() OVER film AS INTEGER) AS version, received_at AS valid_from,
           lead(received_at) OVER film AS valid_to, state.*
    FROM changes WINDOW film AS (PARTITION BY title, year ORDER BY received_at)"""
