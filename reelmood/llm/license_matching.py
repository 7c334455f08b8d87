"""Match file passages against license templates by the cosine similarity of their sparse TF-IDF vectors.

A notice can appear anywhere, so a file's passages are its sentences, lines, paragraphs (split on blank lines) and full
text, plus any term sequence that matches a template exactly. Runs of consecutive sentences, which may span lines and
paragraphs, are compared with templates that are at least half as long. Document frequencies are computed over all
files and stay in a DataFrame. Only the small set of templates is broadcast.

The template terms alone give an upper bound on a passage's cosine similarity. The bound is checked within each file's
row, so only passages that could match are shuffled.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from math import hypot

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_remove,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    flatten,
    from_json,
    greatest,
    lit,
    log,
    lower,
    posexplode,
    size,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from reelmood.llm.columns import let, extract_matches, prefix_scan
from reelmood.llm.license_templates import Template
from reelmood.operators.costly import repartition_if_small, with_column_evaluated_once
from reelmood.operators.joins import lookup_join
from reelmood.workspace import truncate_lineage

# Matches words and numbers, including dotted version numbers.
TERM = r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"
BLANK_LINE = r"\n[ \t\r]*+\n"
SENTENCE_END = r"""\n|[.!?]["')\]]*+\s"""
# Maximum length of a sentence run as a multiple of the template length. Allows for names, years and numbering.
RUN_LENGTH = 2
ROUNDING = 1e-9
# Floor on relative document frequency. Without it, an unseen term would outweigh the rest as the corpus grows.
RARE_TERM_FRACTION = 0.01

Vector = dict[str, float]


def match_templates(
    files: DataFrame, templates: Sequence[Template], min_similarity: float
) -> DataFrame:
    """Return ``file``, ``license`` and ``similarity`` for each passage-template pair that meets ``min_similarity``.

    ``files`` has a ``file`` key and a ``text``. A term's weight is its count times ``1 - ln(fraction)``, where the
    fraction of files containing the term is ``(1 + df) / (1 + n)``, floored at ``RARE_TERM_FRACTION``. Passages with
    identical term sequences are deduplicated within each file.
    """
    spark = files.sparkSession
    texts = repartition_if_small(files)
    idf = 1 - log(
        greatest(
            (1 + zeroifnull("files")) / (1 + files.count()), lit(RARE_TERM_FRACTION)
        )
    )
    doc_freqs = texts.select(
        explode(array_distinct(_terms("text"))).alias("term")
    ).groupBy("term")
    doc_freqs = truncate_lineage(doc_freqs.agg(count("*").alias("files")))
    vectors, template_terms, template_idf = _build_template_vectors(
        doc_freqs, idf, templates
    )
    template_weights = [
        {
            "template": i,
            "license": templates[i].license,
            "size": len(template_terms[i]),
            "term": term,
            "unit": weight,
        }
        for i, vector in vectors.items()
        for term, weight in vector.items()
    ]

    min_cosine_sq = min_similarity**2 - ROUNDING
    passages = _extract_candidate_passages(
        texts, vectors, template_terms, template_idf, min_cosine_sq
    )
    passages = _prune_by_upper_bound(
        passages, list(vectors.values()), template_idf, min_cosine_sq
    )
    term_counts = passages.withColumn("term", explode("terms")).groupBy(
        "file", "passage", "term"
    )
    term_counts = term_counts.agg(count("*").alias("count"), F.min("run").alias("run"))
    weight = (col("count") * idf).alias("weight")
    weights = truncate_lineage(
        lookup_join(term_counts, doc_freqs, "term", "left").select(
            "file", "passage", "run", "term", weight
        )
    )
    norms = weights.groupBy("file", "passage").agg(
        sqrt(F.sum(F.pow("weight", 2))).alias("length")
    )
    dot_products = (
        weights.join(
            broadcast(spark.createDataFrame(pa.Table.from_pylist(template_weights))),
            "term",
        )
        .filter(col("run") <= RUN_LENGTH * col("size"))
        .groupBy("file", "passage", "template", "license")
        .agg(F.sum(col("weight") * col("unit")).alias("product"))
    )
    similarity = F.round(col("product") / col("length"), 9).alias("similarity")
    scored = dot_products.join(norms, ["file", "passage"]).select(
        "file", "license", similarity
    )
    return scored.filter(col("similarity") >= min_similarity)


def _terms(text: Column | str) -> Column:
    return extract_matches(lower(text), TERM)


def _build_template_vectors(
    doc_freqs: DataFrame, idf: Column, templates: Sequence[Template]
) -> tuple[dict[int, Vector], dict[int, list[str]], Vector]:
    """Return the unit vectors and term lists, both keyed by template index, and the IDF of every template term."""
    template_table = pa.table(
        {
            "template": range(len(templates)),
            "text": [template.text for template in templates],
        }
    )
    terms = doc_freqs.sparkSession.createDataFrame(template_table)
    terms = terms.select("template", posexplode(_terms("text")).alias("at", "term"))
    matched_freqs = doc_freqs.join(broadcast(terms), "term", "left_semi")
    vectors = defaultdict(lambda: defaultdict(float))
    template_terms = defaultdict(list)
    idf_rows = (
        terms.join(broadcast(matched_freqs), "term", "left")
        .select("template", "at", "term", idf)
        .collect()
    )
    for template, _, term, weight in sorted(idf_rows):
        vectors[template][term] += weight
        template_terms[template].append(term)
    norms = {template: hypot(*vector.values()) for template, vector in vectors.items()}
    unit_vectors = {
        i: {term: weight / norms[i] for term, weight in vector.items()}
        for i, vector in vectors.items()
    }
    return unit_vectors, template_terms, {term: weight for *_, term, weight in idf_rows}


def _extract_candidate_passages(
    texts: DataFrame,
    vectors: dict[int, Vector],
    template_terms: dict[int, list[str]],
    idf: Vector,
    min_cosine_sq: float,
) -> DataFrame:
    """Return ``file``, ``passage`` and ``terms`` for passages that share enough terms with a template to match it.

    ``run`` is the term count for a multi-sentence run, and 0 for any other passage.
    """
    prefix_terms = sorted(
        {
            term
            for vector in vectors.values()
            for term in _select_prefix_terms(vector, idf, min_cosine_sq)
        }
    )
    vocabulary = sorted({term for vector in vectors.values() for term in vector})
    template_records = [
        {
            "wording": template_terms[i],
            "masses": [
                {"term": term, "mass": weight**2} for term, weight in vector.items()
            ],
        }
        for i, vector in vectors.items()
    ]
    schema = "array<struct<wording: array<string>, masses: array<struct<term: string, mass: double>>>>"
    templates = from_json(lit(json.dumps(template_records)), schema)
    sentences = col("sentences")
    end_offsets = col("ends")

    def has_enough_overlap(terms: Column, template: Column) -> Column:
        """Check the bound: squared cosine is at most the sum of the template's squared weights over shared terms."""
        shared_entries = F.filter(
            template["masses"], lambda entry: array_contains(terms, entry["term"])
        )
        return (
            aggregate(shared_entries, lit(0.0), lambda acc, entry: acc + entry["mass"])
            >= min_cosine_sq
        )

    def may_match(terms: Column) -> Column:
        return exists(
            "candidates", lambda template: has_enough_overlap(terms, template)
        )

    def join_terms(terms: Column) -> Column:
        return concat(lit(" "), concat_ws(" ", terms), lit(" "))

    def wrap_in_array(terms: Column) -> Column:
        return array(terms)

    def find_longest_run(first_sentence: Column, i: Column) -> Column:
        max_end = end_offsets[i] - size(first_sentence) + col("reach")
        n_sentences = size(
            F.filter(
                F.slice(end_offsets, i + 1, col("reach")), lambda end: end <= max_end
            )
        )
        return let(
            F.slice(sentences, i + 1, n_sentences),
            lambda run: when(let(flatten(run), may_match), run),
        )

    files = texts.filter(exists(_terms("text"), lambda term: term.isin(prefix_terms)))
    files = with_column_evaluated_once(files, "terms", _terms("text"))
    shared_terms = array_distinct(F.filter("terms", lambda term: term.isin(vocabulary)))
    candidates = let(
        shared_terms,
        lambda terms: F.filter(
            templates, lambda template: has_enough_overlap(terms, template)
        ),
    )
    files = with_column_evaluated_once(files, "candidates", candidates).filter(
        size("candidates") > 0
    )
    sentence_terms = transform(split("text", SENTENCE_END), _terms)
    files = with_column_evaluated_once(
        files, "sentences", F.filter(sentence_terms, lambda terms: size(terms) > 0)
    )
    files = with_column_evaluated_once(
        files, "ends", prefix_scan(transform(sentences, size))
    )
    files = with_column_evaluated_once(
        files, "reach", RUN_LENGTH * array_max(transform("candidates.wording", size))
    )

    segments = array_distinct(
        concat(split("text", "\n"), split("text", BLANK_LINE), array("text"))
    )
    exact_matches = F.filter(
        "candidates.wording",
        lambda phrase: join_terms(col("terms")).contains(join_terms(phrase)),
    )
    singletons = transform(
        F.filter(
            concat(transform(segments, _terms), sentences, exact_matches), may_match
        ),
        wrap_in_array,
    )
    parts = concat(singletons, array_compact(transform(sentences, find_longest_run)))
    # Every run is a prefix of the longest run that starts at the same sentence.
    runs = files.select("file", "candidates", explode(parts).alias("parts"))
    runs = runs.select("*", posexplode("parts").alias("last", "part"))
    runs = with_column_evaluated_once(
        runs, "terms", flatten(F.slice("parts", 1, col("last") + 1))
    )
    run = when(col("last") > 0, size("terms")).otherwise(0).alias("run")
    return runs.filter(may_match(col("terms"))).select(
        "file", xxhash64("terms").alias("passage"), run, "terms"
    )


def _prune_by_upper_bound(
    passages: DataFrame, vectors: Sequence[Vector], idf: Vector, min_cosine_sq: float
) -> DataFrame:
    """Drop passages whose upper bound on squared cosine similarity is below ``min_cosine_sq``."""
    # Maximum contribution of one occurrence of a term to the dot product with any template.
    max_scores = {
        term: idf[term] * max(vector.get(term, 0.0) for vector in vectors)
        for term in idf
    }
    max_score_map, idf_map = (
        from_json(lit(json.dumps(values)), "map<string, double>")
        for values in (max_scores, idf)
    )

    def sum_shared_weights(weights: Column, power: int) -> Column:
        def add_term(acc: Column, term: Column) -> Column:
            return (
                acc
                + (
                    (size("shared") - size(array_remove("shared", term)))
                    * weights[term]
                )
                ** power
            )

        return aggregate(array_distinct("shared"), lit(0.0), add_term)

    passages = with_column_evaluated_once(
        passages, "shared", F.filter("terms", lambda term: term.isin(*idf))
    )
    # IDF is never below 1, so each occurrence of a non-template term adds at least 1 to the squared norm.
    min_norm_sq = sum_shared_weights(idf_map, 2) + size("terms") - size("shared")
    return passages.filter(
        sum_shared_weights(max_score_map, 1) ** 2 >= min_cosine_sq * min_norm_sq
    )


def _select_prefix_terms(
    vector: Vector, idf: Vector, min_cosine_sq: float
) -> list[str]:
    """Select the rarest terms for prefix filtering. A match needs at least one, as the rest can't reach the threshold."""
    terms_by_idf = sorted(vector, key=lambda term: (idf[term], len(term)))
    cumulative_masses = accumulate(vector[term] ** 2 for term in terms_by_idf)
    return [
        term
        for term, mass in zip(terms_by_idf, cumulative_masses)
        if mass >= min_cosine_sq
    ]
