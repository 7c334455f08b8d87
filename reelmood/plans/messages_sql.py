"""DuckDB SQL equivalents of the exact queries in ``messages``. Lowercase names are SQL fragments.

DuckDB's JSON parser accepts trailing commas and ``NaN``, and uses the first occurrence of a duplicate key, so these
queries are only equivalent for input that contains none of those.
"""

from reelmood.plans.results_sql import all_results, scored


def parsed(text_expr: str) -> str:
    """Build an expression that parses text as JSON, yielding null if it is invalid."""
    return f"CASE WHEN json_valid({text_expr}) THEN CAST({text_expr} AS JSON) END"


def is_integer(json_expr: str, sql_type: str) -> str:
    """Build a predicate that checks whether a JSON value is an integer within the range of ``sql_type``."""
    return f"(json_type({json_expr}) IN ('BIGINT', 'UBIGINT') AND TRY_CAST({json_expr} AS {sql_type}) IS NOT NULL)"


def checked(source: str, classified: bool) -> str:
    """Build the ``checked`` CTE, which validates each JSON ``doc`` in ``source`` and adds ``valid`` and ``movie``."""
    numeric_types = "('BIGINT', 'UBIGINT', 'DOUBLE')"
    sentiment_check = (
        "CAST(r -> 'sentiment' AS VARCHAR) IN ('0', '1')" if classified else "true"
    )
    sentiment_field = ', "sentiment": "INTEGER"' if classified else ""
    movie_schema = f"""{{"budget": "BIGINT", "gross": "BIGINT", "title": "VARCHAR", "genres": ["VARCHAR"],
        "score": "DOUBLE", "year": "INTEGER", "director": "VARCHAR", "actors": ["VARCHAR"],
        "reviews": [{{"title": "VARCHAR", "score": "DOUBLE", "content": "VARCHAR"{sentiment_field}}}]}}"""
    return f"""
        checked AS (
            SELECT *, json_transform(CASE WHEN valid THEN doc END, '{movie_schema}') AS movie FROM (
                SELECT *, coalesce(
                    {is_integer("doc -> 'budget'", "BIGINT")} AND {is_integer("doc -> 'gross'", "BIGINT")}
                    AND {is_integer("doc -> 'year'", "INTEGER")} AND json_type(doc, 'score') IN {numeric_types}
                    AND json_type(doc, 'title') = 'VARCHAR'
                    AND coalesce(json_type(doc, 'director'), 'NULL') IN ('NULL', 'VARCHAR')
                    AND json_type(doc, ['genres', 'actors', 'reviews']) = ['ARRAY', 'ARRAY', 'ARRAY']
                    AND list_has_all(['VARCHAR'], json_type(doc, '$.genres[*]') || json_type(doc, '$.actors[*]'))
                    AND NOT list_contains([
                        coalesce(json_type(r, ['title', 'content']) = ['VARCHAR', 'VARCHAR']
                                 AND json_type(r, 'score') IN {numeric_types} AND {sentiment_check}, false)
                        FOR r IN json_extract(doc, '$.reviews[*]')], false),
                    false) AS valid
                FROM {source}
            )
        )"""


raw_documents_ctes = f"""
    raw AS (SELECT message_id, sent_at, {parsed("msg_value")} AS value FROM raw_messages),
    documents AS (
        SELECT message_id, sent_at, CAST(generate_subscripts(docs, 1) - 1 AS INTEGER) AS doc_pos, unnest(docs) AS doc
        FROM (SELECT *, if(json_type(value) = 'ARRAY', json_extract(value, '$[*]'), [value]) AS docs
              FROM raw WHERE value IS NOT NULL)
    ), {checked("documents", classified=False)}"""
classified_movies_ctes = f"""
    {checked(f"(SELECT *, {parsed('msg_value')} AS doc FROM classified_messages)", classified=True)},
    classified AS (SELECT message_id, sent_at, unnest(movie) FROM checked WHERE valid)"""
archived_movies_ctes = rf"""
    pairs AS (
        SELECT make_timestamp(1000 * CAST(regexp_extract(path, '[0-9]+') AS BIGINT)) AS batch_at,
               {parsed("line[7:-2]")} AS doc
        FROM archive_lines WHERE regexp_full_match(path, 'save-[0-9]{{1,14}}\.txt/[^/]+') AND line LIKE '(null,%)'
    ), {checked("pairs", classified=True)},
    archived AS (SELECT CAST(batch_at AS DATE) AS day, batch_at, unnest(movie) FROM checked WHERE valid)"""

DECODE_MOVIES = f"WITH {classified_movies_ctes} SELECT * FROM classified"
EXPORT_CATALOG = (
    f"WITH {raw_documents_ctes} SELECT unnest(movie) FROM checked WHERE valid"
)
COMPACT_ARCHIVE = f"WITH {archived_movies_ctes} SELECT * FROM archived"
REBUILD_RESULTS_FROM_ARCHIVE = (
    f"WITH {archived_movies_ctes}, {scored('archived')} {all_results}"
)

QUARANTINE_RAW_MOVIES = f"""
    WITH {raw_documents_ctes},
    rejected AS (
        SELECT *, json_type(doc, ['budget', 'gross', 'title', 'genres', 'score', 'year', 'actors', 'reviews'])
                  || flatten([json_type(r, ['title', 'score', 'content'])
                              FOR r IN json_extract(doc, '$.reviews[*]') IF json_type(r) = 'OBJECT']) AS types
        FROM checked WHERE NOT valid
    )
    SELECT message_id, doc_pos, sent_at,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN list_contains([coalesce(t, 'NULL') FOR t IN types], 'NULL') THEN 'missing_field'
                ELSE 'wrong_type' END AS reason
    FROM rejected
    UNION ALL SELECT message_id, 0, sent_at, 'invalid_json' FROM raw WHERE value IS NULL"""

REPLAY_CATALOG = f"""
    WITH entries AS (
        SELECT path, unnest(json_keys(dump)) AS entry_name, unnest(json_extract(dump, '$.*')) AS doc
        FROM (SELECT path, {parsed("content")} AS dump FROM catalog_files) WHERE json_type(dump) = 'OBJECT'
    ), {checked("entries", classified=False)}
    SELECT path, entry_name, valid, movie.title AS title, movie.year AS year,
           CAST(len(movie.reviews) AS INTEGER) AS review_count
    FROM checked"""
