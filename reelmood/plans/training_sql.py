"""DuckDB reference SQL for the exact queries in ``training``. Lowercase names are SQL fragments."""


def terms(text: str) -> str:
    """Build SQL that tokenizes ``text``. DuckDB's ``lower`` needs special handling for dotted I and final sigma."""
    dotted_i_replaced = f"replace({text}, 'İ', 'i' || chr(775))"
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    normalized = rf"regexp_replace({dotted_i_replaced}, '([{cased}])Σ($|[^{cased}])', '\1ς\2', 'g')"
    return rf"regexp_extract_all(lower({normalized}), '[\p{{L}}\p{{N}}_]{{2,}}')"


READ_LABELED_TEXTS = r"""
    SELECT path, split_part(path, '/', 1) AS split, split_part(path, '/', 2) AS label, content AS text
    FROM corpus_files WHERE regexp_full_match(path, '(train|test)/(pos|neg)/[^./][^/]*\.txt')"""

tokenized = f"""
    tokenized AS (
        SELECT path, split, [t FOR t IN {terms("text")} IF NOT list_contains(stop_list, t)] AS terms
        FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list FROM ({READ_LABELED_TEXTS}))
    )"""
vocabulary = """
    vocabulary AS (
        SELECT term, count(*) AS df,
               ln((1 + (SELECT count(*) FROM tokenized WHERE split = 'train')) / (1 + count(*))) + 1 AS idf
        FROM (SELECT unnest(list_distinct(terms)) AS term FROM tokenized WHERE split = 'train')
        GROUP BY term
    )"""

TOKENIZE_CORPUS = f"WITH {tokenized} SELECT path, terms FROM tokenized"
FIT_TFIDF = f"WITH {tokenized}, {vocabulary} SELECT * FROM vocabulary"

TRANSFORM_TFIDF = f"""
    WITH {tokenized}, {vocabulary},
    entries AS (
        SELECT path, term, CAST(count(*) AS INTEGER) AS term_count, count(*) * idf AS entry
        FROM (SELECT path, unnest(terms) AS term FROM tokenized) JOIN vocabulary USING (term)
        GROUP BY path, term, idf
    )
    SELECT path, term, term_count, entry / sqrt(sum(entry * entry) OVER (PARTITION BY path)) AS weight
    FROM entries"""
