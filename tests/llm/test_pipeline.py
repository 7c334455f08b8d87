from collections import Counter

import pytest

import corpus_pipeline
from reelmood.workspace import truncate_lineage
from tests.llm.support import documents, generate_text, table, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "a"),
    (3, LONG_TEXT, "a"),
    (4, generate_text(4, 50), "a"),
    (4, generate_text(4, 50), "a"),
    (5, generate_text(4, 50), "a"),
    (None, generate_text(6, 50), "a"),
]


def test_pipeline_stages_end_to_end(spark, tmp_path):
    clean = [
        (i, generate_text(i, 200), "large" if i % 5 else "a small one")
        for i in range(100)
    ]
    # The low-quality documents and the email address are synthetic.
    low_quality = [
        (200 + i, generate_text(200 + i, 200).replace(" ", " | "), "large")
        for i in range(8)
    ] + [(210, None), (211, "")]
    duplicates = [clean[1], (300, clean[2][1].replace(" ", "\n"), "large")]
    edge_cases = [
        (None, f"{generate_text(400, 100)} someone@mail.test", None),
        (401, generate_text(401, 20_000), "large"),
    ]
    labels = [(i, 1, None) for i in range(50)] + [(200, 0, 0), (None, None, None)]
    table(spark, LABELS_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")
    stage_dfs = [
        with_conflicting_columns(
            documents(spark, clean + low_quality + duplicates + edge_cases)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(truncate_lineage(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(docs.dtypes == stage_dfs[0].dtypes for docs in stage_dfs[:-1])

    filtered, deduplicated, redacted, mixed = (
        Counter(row.doc_id for row in docs.collect()) for docs in stage_dfs[1:-1]
    )
    assert filtered == Counter(row[0] for row in clean + duplicates + edge_cases)
    assert deduplicated == redacted == Counter(row[0] for row in clean + edge_cases)
    redacted_row = stage_dfs[3].filter("doc_id IS NULL").first()
    assert redacted_row.text.endswith(" [EMAIL]") and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert mixed[0] == mixed[None] == 3 and mixed[1] <= 1
    chunks = [
        chunk
        for row in stage_dfs[-1].collect()
        for chunk in zip(row.doc_ids, row.starts)
    ]
    assert Counter(doc_id for doc_id, start in chunks if start == 0) == mixed


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (corpus_pipeline.filter_quality, [3, 4, 4, 5, None]),
        (corpus_pipeline.drop_near_duplicates, [1, 3, 4, None]),
        (corpus_pipeline.redact_personal_data, [1, 2, 3, 4, 4, 5, None]),
        (corpus_pipeline.mix_sources, [3, 4, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, stage, kept_ids):
    table(spark, LABELS_SCHEMA, [(3, 1, 0)]).write.parquet(f"{tmp_path}/labels.parquet")
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    result = stage(spark, docs, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in result) == Counter(kept_ids)
    assert set(result) <= set(docs.collect())


def test_packing_handles_edge_cases_in_isolation(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    sequences = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    packed_doc_ids = [
        doc_id
        for row in sequences
        for doc_id, start in zip(row.doc_ids, row.starts)
        if start == 0
    ]
    assert Counter(packed_doc_ids) == Counter(row[0] for row in EDGE_CASE_ROWS)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
