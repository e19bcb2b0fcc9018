from collections import Counter

import corpus_pipeline
from holdfast.llm.corpus import materialize
from tests.llm.samples import (
    collect_row_counts,
    create_corpus_df,
    replace_words,
    make_edge_case_docs,
    generate_text,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def write_tables(spark, output_dir, docs, benchmark_items):
    create_corpus_df(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_corpus_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    item = generate_text(30, 1)
    base_text = generate_text(200, 2)
    texts = [
        base_text,
        base_text,
        replace_words(base_text, [9], "x"),
        f"{generate_text(60, 3)} {item}",
        generate_text(90, 4).upper(),
        generate_text(90, 5),
    ]
    rows = [(i, text, "web") for i, text in enumerate(texts)] + [
        (*doc, None) for doc in make_edge_case_docs()
    ]
    stage_dfs = [write_tables(spark, tmp_path, rows, [(1, item)])]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path)), name))
    docs_df, filtered_df, deduplicated_df, decontaminated_df, mixed_df, manifest_df = (
        stage_dfs
    )

    def count_doc_ids(df):
        return Counter(row.doc_id for row in df.select("doc_id").collect())

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert count_doc_ids(filtered_df) == Counter(
        [0, 1, 2, 3, 5, 9005, 9006, 9006, 9006, None, None]
    )
    assert count_doc_ids(deduplicated_df) == Counter([0, 3, 5, 9005, 9006, 9006, None])
    assert count_doc_ids(decontaminated_df) == Counter([0, 5, 9005, 9006, 9006, None])
    words_before, words_after = (
        sum(
            len(split_words(text))
            for (text,) in collect_row_counts(df, "text").elements()
        )
        for df in (decontaminated_df, mixed_df)
    )
    assert words_after == 1.5 * words_before and count_doc_ids(mixed_df)[0] == 2
    assert count_doc_ids(manifest_df) == count_doc_ids(mixed_df)


def test_empty_input_returns_empty_manifest(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
