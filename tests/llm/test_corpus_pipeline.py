"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pyarrow as pa

import corpus_pipeline
from sealframe.llm.vocabulary import Vocabulary
from sealframe.sources.scratch import materialize
from tests.llm.corpus import PASSAGE, sort_rows, generate_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(30, 40)

TEXTS = [
    (1, generate_text(31, 300)),
    (2, f"{generate_text(32, 50)}. You are a stupid idiot."),
    (3, generate_text(31, 300).upper()),
    (4, f"{generate_text(33, 40)} {PASSAGE}"),
    (5, f"{PASSAGE} {generate_text(34, 40)}"),
    (6, f"{generate_text(35, 100)} {QUESTION}"),
    (7, None),
    (8, ""),
    (9, generate_text(36, 60)),
    (9, generate_text(36, 60)),
    (None, generate_text(37, 20_000)),
]


def write_tables(spark, folder, texts):
    rows = [(i, text, None, "web", text and len(text) or 0) for i, text in texts]
    tables = {
        "documents": table(spark, rows, DOCUMENTS_SCHEMA),
        "labels": table(spark, [], "doc_id long, toxic int"),
        "benchmark": table(
            spark, [(1, QUESTION)] * bool(texts), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return tables["documents"]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs_df = source_df = write_tables(spark, tmp_path, TEXTS)
    trimmed_texts = {4: f"{generate_text(33, 40)} ", 5: generate_text(34, 40)}
    non_toxic = [row for row in TEXTS if row[0] != 2]
    deduped = {row for row in non_toxic if row[0] not in (3, 8)}
    span_deduped = [(i, trimmed_texts.get(i, text)) for i, text in deduped]
    decontaminated = [row for row in span_deduped if row[0] != 6]

    *filters, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filters, (non_toxic, deduped, span_deduped, decontaminated), strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == source_df.dtypes
        assert sort_rows(docs_df.select("doc_id", "text").collect()) == sort_rows(
            expected
        )
    assert docs_df.where("n_chars != length(text)").isEmpty()

    encoded_rows = encode(spark, docs_df, str(tmp_path)).collect()
    decoded = (
        Vocabulary.read()
        .decode(pa.array([row.token_ids for row in encoded_rows]))
        .to_pylist()
    )
    expected = [(i, (text or "").encode()) for i, text in decontaminated]
    assert sort_rows(zip([row.doc_id for row in encoded_rows], decoded)) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
