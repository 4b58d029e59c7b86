from random import Random
from unittest import mock

import corpus_pipeline
from tallyhawk.llm import decontamination
from tallyhawk.llm.corpus import SCHEMAS
from tallyhawk.sources.frames import parse_schema
from tallyhawk.sources.workspace import as_parquet
from tests.helpers import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = Random(1)
    benchmark_text = generate_text(rng, 25)
    original = generate_text(rng, 300)
    template = generate_text(rng, 40)
    clean_texts = [generate_text(rng, 100) for _ in range(12)]
    texts = {
        doc_id: f"{text}\nAll rights reserved."
        for doc_id, text in enumerate(clean_texts)
    }
    texts |= {20: original, None: generate_text(rng, 30_000)}
    removed_by_stage = [
        {100: " | ".join(generate_text(rng, 60).split())}
        | dict(enumerate(EDGE_CASE_TEXTS, start=101)),
        dict.fromkeys(range(200, 210), template),
        {300: original, 301: f"{original} and more"},
        {400: f"{generate_text(rng, 200)} {benchmark_text} {generate_text(rng, 50)}"},
    ]
    for removed in removed_by_stage:
        texts |= removed
    table(spark, "benchmark", [(1, benchmark_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    docs_df = documents(spark, [*texts.values(), texts[0]], [*texts, 0])
    for (_, stage), removed in zip(corpus_pipeline.STAGES, removed_by_stage):
        docs_df = as_parquet(
            stage(spark, add_conflicting_columns(docs_df), str(tmp_path))
        )
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed
        }
        assert docs_df.schema == parse_schema(SCHEMAS["documents"])
        assert values(docs_df, "doc_id") == [0, *sorted(texts.keys() - {None}), None]
    assert set(values(docs_df.filter("doc_id < 12"), "text", "n_chars")) == {
        (text, len(text)) for text in clean_texts
    }
    packed_df = corpus_pipeline.STAGES[-1][1](
        spark, add_conflicting_columns(docs_df), str(tmp_path)
    )
    assert values(packed_df.filter("piece = 0"), "doc_id") == values(docs_df, "doc_id")


def test_decontamination_fits_latent_space_on_full_corpus(spark, tmp_path):
    rng = Random(2)
    table(spark, "benchmark", [(1, generate_text(rng, 25))]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = documents(spark, [generate_text(rng, 8000)] * 80)
    with mock.patch.object(
        decontamination, "fit_latent_space", wraps=decontamination.fit_latent_space
    ) as fit_spy:
        assert (
            corpus_pipeline.remove_benchmark_leaks(
                spark, docs_df, str(tmp_path)
            ).count()
            == 80
        )
    assert fit_spy.call_args.args[0].count() == 80


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name in ("documents", "benchmark"):
        table(spark, name, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
