import random

import corpus_pipeline
from gradyield.session import materialize
from tests.llm.corpus import generate_random_text, add_conflicting_columns
from tests.support import make_df


def write_tables(spark, folder, documents, benchmark_texts):
    rows = [
        (doc_id, text, "en", f"src{(doc_id or 0) % 2}", text and len(text))
        for doc_id, text in documents
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    tables = {
        "documents": add_conflicting_columns(make_df(spark, schema, rows)),
        "benchmark": make_df(
            spark, "item_id long, text string", enumerate(benchmark_texts)
        ),
        "labels": make_df(spark, "doc_id long, toxic int", []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    rng = random.Random(13)
    first_line, second_line, benchmark_text = (
        generate_random_text(rng, 60) for _ in range(3)
    )
    wrapped_lines = [generate_random_text(rng, 10) for _ in range(30)]
    texts = [
        f"{first_line}\n{second_line}",
        f"{generate_random_text(rng, 60)} you stupid m0r0n",  # Synthetic toxic example.
        f"{first_line}\n{second_line}s",
        f"{generate_random_text(rng, 60)}\n{first_line}",
        "\n".join(wrapped_lines),
        " ".join(wrapped_lines),
        f"{generate_random_text(rng, 60)} {benchmark_text}",
        None,
        " ",
    ]
    write_tables(
        spark,
        tmp_path,
        [*enumerate(texts), (0, texts[0]), (None, "no id")],
        [benchmark_text],
    )

    docs = input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    remaining_ids = set(range(len(texts)))
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        rows = docs.collect()
        assert all(row.n_chars == len(row.text) for row in rows if row.text)
        dropped_by_stage[name] = remaining_ids - (
            remaining_ids := {row.doc_id for row in rows}
        )
    assert dropped_by_stage == {
        "toxicity": {1},
        "line_dedup": {2},
        "simhash_dedup": {5, 8},
        "decontamination": {6},
        "source_mixing": {7},
    }
    assert sum(row.n_words for row in rows) == 1.5 * (120 + 60 + 300)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
