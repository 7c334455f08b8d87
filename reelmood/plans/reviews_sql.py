"""DuckDB SQL equivalents of the exact queries in ``reviews``. Lowercase names are fragments for ``WITH`` clauses."""

from reelmood.plans.training_sql import READ_LABELED_TEXTS, terms

# CTEs for the saved models and their terms. ``age`` ranks the models by recency, with 1 for the latest.
models = """
    models AS (SELECT *, row_number() OVER (ORDER BY saved_at DESC, model_id DESC) AS age FROM sentiment_models),
    model_terms AS (SELECT model_id, age, unnest(terms, recursive := true) FROM models)"""


def build_margin_ctes(source: str) -> str:
    """Build the ``parts`` and ``margins`` CTEs, which apply every model to each distinct ``content`` in ``source``."""
    return f"""{models},
        contents AS (SELECT DISTINCT content FROM {source}),
        entries AS (
            SELECT content, model_id, age, term, weight, count(*) * idf AS entry
            FROM (SELECT content, unnest({terms("content")}) AS term FROM contents) JOIN model_terms USING (term)
            GROUP BY content, model_id, age, term, weight, idf
        ),
        parts AS (
            SELECT content, model_id, age, term,
                   weight * entry / sqrt(sum(entry * entry) OVER (PARTITION BY content, model_id)) AS part
            FROM entries
        ),
        margins AS (
            SELECT content, model_id, age, count(term) AS known_terms,
                   intercept + coalesce(sum(part), 0) AS margin, CAST(margin > 0 AS INTEGER) AS predicted
            FROM (SELECT content, unnest((SELECT list(age) FROM models)) AS age FROM contents)
            JOIN models USING (age) LEFT JOIN parts USING (content, model_id, age)
            GROUP BY content, model_id, age, intercept
        )"""


EXPLODE_REVIEWS = """
    SELECT movie_id, CAST(position - 1 AS INTEGER) AS review_pos, title AS movie_title, r.title AS review_title,
           r.score AS stars, r.content AS content, r.sentiment AS sentiment
    FROM (SELECT movie_id, title, unnest(reviews) AS r, generate_subscripts(reviews, 1) AS position FROM movies)"""

review_rows = f"review_rows AS ({EXPLODE_REVIEWS})"
classified_reviews_ctes = f"""{review_rows}, {build_margin_ctes("review_rows")},
    judged AS (SELECT * FROM review_rows JOIN margins USING (content))"""
# Aggregates to one row per movie. Requires a ``verdicts`` CTE with ``stored`` and ``new`` sentiment columns.
rescored = """
    SELECT movie_id, list(new ORDER BY review_pos) AS sentiments,
           CAST(count(*) FILTER (new <> stored) AS INTEGER) AS changed,
           CAST(10 * sum(new) // count(*) AS INTEGER) AS sentiment_score
    FROM verdicts GROUP BY movie_id"""

ATTACH_SENTIMENTS = f"""
    WITH {review_rows},
    last_labels AS (
        SELECT * FROM review_labels WHERE label IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY movie_id, review_pos ORDER BY labelled_at DESC, label_id DESC) = 1
    ),
    verdicts AS (
        SELECT movie_id, review_pos, sentiment AS stored, coalesce(CAST(label <> 'neg' AS INTEGER), sentiment) AS new
        FROM review_rows LEFT JOIN last_labels USING (movie_id, review_pos)
    )
    {rescored}
    UNION ALL SELECT movie_id, [], 0, NULL FROM movies WHERE len(reviews) = 0"""

CLASSIFY_MOVIES = f"""
    WITH {classified_reviews_ctes},
    verdicts AS (SELECT movie_id, review_pos, sentiment AS stored, predicted AS new FROM judged WHERE age = 1)
    {rescored}"""

PREDICT_SENTIMENT = f"""
    WITH {build_margin_ctes("corpus_files")}
    SELECT path, CAST(known_terms AS INTEGER) AS known_terms, margin, if(margin > 0, 'pos', 'neg') AS predicted
    FROM corpus_files JOIN margins USING (content) WHERE age = 1"""

# Confusion matrix and accuracy per model. Requires a ``tests`` CTE with ``label`` and ``content`` columns.
evaluation_metrics = f"""{build_margin_ctes("tests")}
    SELECT model_id, count(label) AS texts,
           count(*) FILTER (label = 'pos' AND predicted = 1) AS true_pos,
           count(*) FILTER (label = 'pos' AND predicted = 0) AS false_neg,
           count(*) FILTER (label = 'neg' AND predicted = 1) AS false_pos,
           count(*) FILTER (label = 'neg' AND predicted = 0) AS true_neg,
           (true_pos + true_neg) / nullif(texts, 0) AS accuracy
    FROM models LEFT JOIN (SELECT * FROM tests JOIN margins USING (content)) USING (model_id)
    GROUP BY model_id"""

EVALUATE_ACCURACY = f"""
    WITH tests AS (SELECT label, text AS content FROM ({READ_LABELED_TEXTS}) WHERE split = 'test'),
    {evaluation_metrics}"""

HAND_LABEL_ACCURACY = f"""
    WITH {review_rows},
    tests AS (
        SELECT label, content FROM review_labels JOIN review_rows USING (movie_id, review_pos)
        WHERE label IN ('pos', 'neg')
        QUALIFY row_number() OVER (PARTITION BY movie_id, review_pos ORDER BY labelled_at DESC, label_id DESC) = 1
    ),
    {evaluation_metrics}"""

COMPARE_MODELS = f"""
    WITH {classified_reviews_ctes},
    per_movie AS (
        SELECT movie_id, count(*) AS review_count,
               count(*) FILTER (new.predicted > old.predicted) AS up,
               count(*) FILTER (new.predicted < old.predicted) AS down,
               10 * sum(old.predicted) // count(*) AS old_score, 10 * sum(new.predicted) // count(*) AS new_score
        FROM judged AS new JOIN judged AS old USING (movie_id, review_pos)
        WHERE new.age = 1 AND old.age = 2 GROUP BY movie_id
    )
    SELECT genre, count(*) AS movies, CAST(sum(review_count) AS BIGINT) AS reviews,
           CAST(sum(up) AS BIGINT) AS to_positive, CAST(sum(down) AS BIGINT) AS to_negative,
           avg(old_score) AS old_mean, avg(new_score) AS new_mean
    FROM per_movie JOIN (SELECT movie_id, unnest(genres) AS genre FROM movies) USING (movie_id)
    GROUP BY genre"""

REVIEW_STAR_AGREEMENT = f"""
    WITH {classified_reviews_ctes}
    SELECT CAST(floor(stars) AS BIGINT) AS stars, count(*) AS reviews,
           count(*) FILTER (sentiment = 1) AS stored_positive, count(*) FILTER (predicted = 1) AS predicted_positive,
           avg(CAST(sentiment = predicted AS INTEGER)) AS agreement, avg(margin) AS mean_margin
    FROM judged WHERE age = 1 GROUP BY 1"""

EXPLAIN_MOVIE_SENTIMENT = f"""
    WITH {classified_reviews_ctes},
    contributions AS (
        SELECT movie_id, term, sum(part) / review_count AS contribution
        FROM (SELECT movie_id, content, count(*) OVER (PARTITION BY movie_id) AS review_count FROM review_rows)
        JOIN parts USING (content) WHERE age = 1 GROUP BY movie_id, term, review_count
    )
    SELECT movie_id,
           CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(abs(contribution), 9) DESC, term)
                AS INTEGER) AS rank,
           term, contribution
    FROM contributions QUALIFY rank <= 3"""

VOCABULARY_GAPS = f"""
    WITH {review_rows}, {models}
    SELECT term, count(*) AS occurrences, count(DISTINCT (movie_id, review_pos)) AS reviews,
           count(DISTINCT movie_id) AS movies
    FROM (SELECT movie_id, review_pos, unnest({terms("content")}) AS term FROM review_rows)
    WHERE term NOT IN (SELECT term FROM model_terms WHERE age = 1 UNION ALL SELECT word FROM stop_words)
    GROUP BY term"""

ASPECT_SENTIMENT = rf"""
    WITH {review_rows},
    sentences AS (SELECT movie_id, unnest(regexp_split_to_array(content, '[.!?\n]')) AS content FROM review_rows),
    mentions AS (
        FROM (SELECT *, unnest(list_distinct({terms("content")})) AS aspect FROM sentences)
        WHERE aspect IN (
            'acting', 'cast', 'dialogue', 'effects', 'ending', 'music', 'pacing', 'plot', 'script', 'story'
        )
    ), {build_margin_ctes("mentions")}
    SELECT movie_id, aspect, count(*) AS mentions, CAST(sum(predicted) AS BIGINT) AS positive,
           CAST(10 * sum(predicted) // count(*) AS INTEGER) AS aspect_score
    FROM mentions JOIN margins USING (content) WHERE age = 1 GROUP BY movie_id, aspect"""
