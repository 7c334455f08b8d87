"""DuckDB SQL equivalents of the queries in ``results``. Lowercase names are fragments for ``WITH`` clauses."""

# Sentiment score expression for a row with a list of classified ``reviews``.
score = "CAST(10 * list_sum([r.sentiment FOR r IN reviews]) // nullif(len(reviews), 0) AS INTEGER)"


def scored(source: str) -> str:
    """Build the ``scored`` CTE, which filters ``source`` to rows with reviews and adds ``sentiment_score``."""
    return f"scored AS (SELECT *, {score} AS sentiment_score FROM {source} WHERE len(reviews) > 0)"


def means(key: str, key_expr: str, condition: str = "true") -> str:
    """Build a query for the truncated mean sentiment score of ``scored``, grouped by ``key``."""
    return f"""
        SELECT {key}, count(*) AS movies, CAST(sum(sentiment_score) // count(*) AS INTEGER) AS value
        FROM (SELECT {key_expr} AS {key}, sentiment_score FROM scored WHERE {condition})
        GROUP BY {key}"""


def board(key: str, key_expr: str, condition: str = "true") -> str:
    """Build a leaderboard query that ranks the rows of ``means`` and keeps the top ten."""
    return f"""
        SELECT CAST(row_number() OVER (ORDER BY value DESC, {key}) AS INTEGER) AS rank, *
        FROM ({means(key, key_expr, condition)})
        QUALIFY rank <= 10"""


genre_means = means("genre", "unnest(genres)")
director_leaderboard = board("director", "director", "director IS NOT NULL")
actor_leaderboard = board("actor", "unnest(actors)")
year_leaderboard = board("year", "year", "year > 0")
overall_means = """
    SELECT count(*) AS movies,
           CAST(CAST(sum(CAST(score AS DECIMAL(24, 6))) * 1000000 AS HUGEINT) // (1000000 * count(*))
                AS INTEGER) AS score,
           CAST(sum(sentiment_score) // count(*) AS INTEGER) AS sentiment
    FROM scored HAVING count(*) > 0"""
all_results = f"""
    SELECT 'genre' AS topic, genre AS name, value FROM ({genre_means})
    UNION ALL SELECT 'director', director, value FROM ({director_leaderboard})
    UNION ALL SELECT 'actors', actor, value FROM ({actor_leaderboard})
    UNION ALL SELECT 'years', CAST(year AS VARCHAR), value FROM ({year_leaderboard})
    UNION ALL SELECT 'score', unnest(['score', 'sentiment']), unnest([score, sentiment]) FROM ({overall_means})"""

MOVIE_SENTIMENT_SCORE = f"""
    SELECT movie_id, title, CAST(len(reviews) AS INTEGER) AS review_count,
           CAST(len([r FOR r IN reviews IF r.sentiment = 1]) AS INTEGER) AS positive_count,
           {score} AS sentiment_score
    FROM movies"""

TRUNCATED_MEAN_BY_ACTOR = f"""
    SELECT actor, count(*) AS credits, count(s) AS scored, CAST(coalesce(sum(s), 0) AS BIGINT) AS score_sum,
           CAST(coalesce(sum(s), 0) // greatest(1, count(s)) AS INTEGER) AS value
    FROM (SELECT unnest(actors) AS actor, {score} AS s FROM movies)
    GROUP BY actor"""

GENRE_SENTIMENT = f"WITH {scored('movies')} {genre_means}"
TOP_DIRECTORS = f"WITH {scored('movies')} {director_leaderboard}"
TOP_ACTORS = f"WITH {scored('movies')} {actor_leaderboard}"
TOP_YEARS = f"WITH {scored('movies')} {year_leaderboard}"
SCORE_VS_SENTIMENT = f"WITH {scored('movies')} {overall_means}"

RESULTS_PER_DISTINCT_FILM = f"""
    WITH films AS (
        SELECT * FROM movies
        QUALIFY title = ''
             OR row_number() OVER (PARTITION BY title, year ORDER BY received_at DESC, movie_id DESC) = 1
    ), {scored("films")}
    {all_results}"""
