"""DuckDB SQL reference implementations of some of the predefined queries."""

FORMATTED_CHATS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), written AS (
    SELECT *, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS written,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, md5(text)) AS number
    FROM turns
), logs AS (
    SELECT conv_id, list([role, text] ORDER BY number) AS log FROM written GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS conv_id, len(log) AS n_turns, count(*) AS n_copies FROM logs AS own
    WHERE NOT EXISTS (SELECT 1 FROM logs WHERE len(log) > len(own.log) AND log[:len(own.log)] = own.log)
    GROUP BY log
), placed AS (
    SELECT *, (number - 1) // 4096 AS part,
           sum(length(written)) OVER (PARTITION BY conv_id, (number - 1) // 4096 ORDER BY number)::INT AS reach
    FROM written
)
SELECT conv_id, part, n_turns, n_copies, string_agg(written, '' ORDER BY number) AS text,
       coalesce(list({'start': (reach - length(text) - 11)::INT, 'end': reach} ORDER BY number)
                FILTER (role = 'assistant'), []) AS loss_spans
FROM placed JOIN maximal USING (conv_id)
GROUP BY conv_id, part, n_turns, n_copies
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN place + 34 <= total THEN string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS passage
    FROM words
), counted AS (
    SELECT *, passage IS NOT NULL AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
