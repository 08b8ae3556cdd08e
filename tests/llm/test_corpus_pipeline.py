"""End-to-end pipeline tests on a small corpus with known bad records. The spam and the credential are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from genetally.llm.corpus import TRAINING_TOKENIZER
from genetally.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerFile
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows

CLEAN_DOCS = [(i, generate_text(i, 60 + 9 * i)) for i in range(40)]
SPAM_DOCS = [
    (100 + i, generate_text(100 + i, 90).replace(" ", "$$$ ")) for i in range(12)
]
MALFORMED_DOCS = list(enumerate(EDGE_CASE_TEXTS, 200))
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[20][1]),
    (301, f"{CLEAN_DOCS[21][1]} again"),
    CLEAN_DOCS[22],
]
DOC_WITH_SECRET = (
    400,
    f"{generate_text(400, 200)} api_key = 'Zr8Kq2Vx7Lm4' {generate_text(401, 50)}",
    None,
)
EDGE_CASE_DOCS = [(None, generate_text(500, 100)), (501, generate_text(501, 30_000))]
LABELS = [
    *((doc_id, 1) for doc_id, _ in CLEAN_DOCS[:30]),
    *((doc_id, 0) for doc_id, _ in SPAM_DOCS[:9]),
    (39, None),
    (None, 0),
]


def write_corpus(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id LONG, quality INT").coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict:
    """Run the pipeline and return each stage's input by stage name, with the final output under `result`."""
    rows = [
        *CLEAN_DOCS,
        *SPAM_DOCS,
        *MALFORMED_DOCS,
        *DUPLICATE_DOCS,
        DOC_WITH_SECRET,
        *EDGE_CASE_DOCS,
    ]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, LABELS)
    captured = {}

    def wrap_stage(name: str, stage):
        return name, lambda session, docs_df, data_dir: stage(
            session, captured.setdefault(name, docs_df), data_dir
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
        )
        captured["result"] = corpus_pipeline.run(spark, corpus_dir)
    return captured


def test_each_filter_drops_only_expected_documents(spark, stages):
    retained_docs = [*CLEAN_DOCS, DOC_WITH_SECRET, *EDGE_CASE_DOCS]
    assert collect_sorted_rows(stages["quality_classifier"]) == collect_sorted_rows(
        documents(spark, [*retained_docs, *DUPLICATE_DOCS, *SPAM_DOCS])
    )
    assert collect_sorted_rows(stages["near_duplicates"]) == collect_sorted_rows(
        documents(spark, [*retained_docs, *DUPLICATE_DOCS])
    )
    assert collect_sorted_rows(stages["secret_scan"]) == collect_sorted_rows(
        documents(spark, retained_docs)
    )


def test_packed_sequences_decode_to_full_masked_texts(spark, stages):
    masked_docs = [
        *CLEAN_DOCS,
        (400, DOC_WITH_SECRET[1].replace("Zr8Kq2Vx7Lm4", "<SECRET>"), None),
        *EDGE_CASE_DOCS,
    ]
    assert collect_sorted_rows(stages["packing"]) == collect_sorted_rows(
        documents(spark, masked_docs)
    )
    pieces = stages["result"].orderBy("start").collect()
    tokenizer = TokenizerFile.read(TRAINING_TOKENIZER).tokenizer()
    for doc_id, text, *_ in masked_docs:
        *ids, eos_id = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id),
            TOKEN_ID_DTYPE,
        ).tolist()
        assert (tokenizer.decode(ids), eos_id) == (text, 1)


def test_downstream_stages_handle_null_and_empty_texts(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [], [])
    docs_df = documents(spark, [(1, None, None), (2, ""), (None, None)])
    for stage in (
        corpus_pipeline.apply_quality_classifier,
        corpus_pipeline.mask_secrets,
    ):
        assert collect_sorted_rows(
            stage(spark, docs_df, data_dir).drop("n_chars")
        ) == collect_sorted_rows(docs_df.drop("n_chars"))
    assert (
        collect_sorted_rows(
            corpus_pipeline.pack_sequences(spark, docs_df, data_dir), "doc_tokens"
        )
        == [(1,)] * 3
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
