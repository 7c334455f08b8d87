"""Check the query plan properties that determine whether operators scale on a cluster."""

from collections.abc import Iterator

import pytest

from reelmood.llm import mixing, personal_data, quality, simhash, substrings
from tests.llm.support import documents, generate_text


def iter_plan_nodes(node) -> Iterator:
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from iter_plan_nodes(children.apply(i))


@pytest.mark.parametrize(
    ("operator", "shuffles"),
    [
        pytest.param(
            lambda docs: quality.filter_by_quality(docs, quality.QualityModel((0,))),
            0,
            id="quality",
        ),
        pytest.param(personal_data.redact_personal_data, 0, id="personal data"),
        pytest.param(simhash.drop_near_duplicates, 1, id="near duplicates"),
        pytest.param(substrings.remove_repeated_passages, 1, id="passages"),
        pytest.param(
            lambda docs: mixing.mix_documents(docs, mixing.MixConfig((1,))),
            1,
            id="mixing",
        ),
    ],
)
def test_text_column_is_shuffled_at_most_once(
    spark, configure, tmp_path, operator, shuffles
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    documents(
        spark, [(doc_id, generate_text(doc_id, 50)) for doc_id in range(9)]
    ).write.parquet(f"{tmp_path}/docs")
    nodes = list(
        iter_plan_nodes(
            operator(spark.read.parquet(f"{tmp_path}/docs"))
            ._jdf.queryExecution()
            .executedPlan()
        )
    )
    assert (
        sum(
            node.nodeName() == "Exchange" and "text" in node.schema().fieldNames()
            for node in nodes
        )
        == shuffles
    )
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & {
        node.nodeName() for node in nodes
    }
