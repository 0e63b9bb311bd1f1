import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfmill.llm import queries
from shelfmill.sources.scratch import materialize
from tests.llm.corpus import (
    keeps_clashes,
    build_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(corpus_dir: Path, docs: list[tuple], labels: list[tuple]) -> str:
    tables = {
        "documents": create_arrow_table(docs, DOCUMENTS_SCHEMA),
        "labels": create_arrow_table(labels, "doc_id bigint, quality int"),
        "pages": create_arrow_table([], "page_id bigint, url string"),
        "embeddings": pa.schema(
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
        ).empty_table(),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    passage = generate_text(rng, 55)
    texts = {doc_id: generate_text(rng, rng.randint(100, 400)) for doc_id in range(40)}
    texts |= {
        doc_id: generate_text(rng, 90).replace(" ", "$$$ ") for doc_id in range(40, 60)
    }
    texts |= {
        60: texts[0],
        61: texts[1].replace(" ", "  ", 1),
        62: f"{texts.pop(2)} {passage}",
    }
    texts |= {63: f"{passage} {texts.pop(3)}"}
    rows = [*texts.items(), *build_edge_case_rows()]
    doc_rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), text and len(text) or None)
        for doc_id, text in rows
    ]
    corpus_dir = write_corpus(
        tmp_path, doc_rows, [(doc_id, int(doc_id < 40)) for doc_id in range(60)]
    )

    docs_df = add_conflicting_columns(
        queries.read_corpus_table(spark, corpus_dir, "documents")
    )
    outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        outputs[name] = docs_df.collect()
        assert (
            name == "tokens"
            or docs_df.dtypes == input_dtypes
            and all(map(keeps_clashes, outputs[name]))
        )

    filtered, deduplicated, trimmed = (
        {r.doc_id: r for r in outputs[name] if r.doc_id in texts}
        for name in list(outputs)[:3]
    )
    assert (
        filtered.keys() == texts.keys() - range(40, 60)
        and deduplicated.keys() == filtered.keys() - {60, 61} == trimmed.keys()
    )
    for doc_id, row in trimmed.items():
        assert row.text == texts[doc_id].replace(
            passage, ""
        ).strip() and row.n_chars == len(row.text)
    assert set(outputs["source_mix"]) < set(outputs["repeated_passages"])
    assert len(set(outputs["source_mix"])) < len(outputs["source_mix"])
    decoded = docs_df.select(
        queries.load_tokenizer(spark).decode("token_ids").cast("string")
    ).collect()
    assert sorted(text for (text,) in decoded) == sorted(
        row.text or "" for row in outputs["source_mix"]
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.url_verdicts,
        queries.embedding_duplicates,
        queries.token_digests,
        queries.repeated_passages,
        queries.license_findings,
        queries.document_languages,
        queries.source_mix,
        queries.simhash_duplicates,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [], [])).collect() == []
