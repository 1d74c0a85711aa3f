from pyspark.sql.functions import lit

import corpus_pipeline
from newstide.llm.pieces import SentencePieceTokenizer
from newstide.llm.queries import TOKENIZER_MODEL
from newstide.llm.tables import select_training_texts
from newstide.llm.workspace import Workspace
from tests.comparison import assert_rows_equal
from tests.frames import create_df, to_local_path
from tests.llm.corpora import (
    BLANK_TEXTS,
    CONFLICTING_COLUMNS,
    ProseGenerator,
    create_documents_df,
    generate_quality_samples,
)


def write_corpus(spark, data_dir, doc_rows, label_rows, benchmark_texts):
    create_documents_df(spark, doc_rows).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id long, quality int", label_rows).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(
        spark, "item_id long, text string", enumerate(benchmark_texts)
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    prose = ProseGenerator(11)
    labelled_samples = dict(enumerate(generate_quality_samples(10, 300)))
    original = prose.sentences(30)
    passage = prose.sentences(8)
    benchmark_text = prose.sentences(3)
    first_text = prose.sentences(20)
    second_text = prose.sentences(20)
    rows = [
        *((doc_id, text) for doc_id, (text, _) in labelled_samples.items()),
        *(
            (1000, original),
            (1000, original),
            (1001, original),
            (1002, f"{original} Again."),
        ),
        *(
            (1003, f"{first_text} {passage}"),
            (1004, f"{passage} {second_text}"),
            (1005, f"{prose.sentences(20)} {benchmark_text}"),
        ),
        *enumerate(BLANK_TEXTS, start=1006),
    ]
    labels = [(doc_id, label) for doc_id, (_, label) in labelled_samples.items()]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels, [benchmark_text])
    )
    clean_rows = [
        (doc_id, text) for doc_id, (text, label) in labelled_samples.items() if label
    ]
    assert_rows_equal(
        encoded_df.filter("round_trips").select(
            "doc_id", SentencePieceTokenizer(TOKENIZER_MODEL).decode("ids")
        ),
        [*clean_rows, (1000, original), (1003, first_text), (1004, second_text)],
    )


def test_passage_deduplication_updates_length_and_drops_fully_duplicated_documents(
    spark,
):
    passage = ProseGenerator(12).text(40)
    docs_df = create_documents_df(
        spark, [(1, passage), (2, f"öwn {passage}"), (3, None), (4, " ")]
    ).withColumn("n_chars", lit(99))
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df,
        [
            (2, "öwn", *CONFLICTING_COLUMNS, 3),
            (3, None, *CONFLICTING_COLUMNS, 99),
            (4, " ", *CONFLICTING_COLUMNS, 99),
        ],
    )


def test_empty_corpus_preserves_schema_until_last_stage(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [], [], [])
    docs_df = create_documents_df(spark, [])
    *filtered_dfs, encoded_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        all(df.dtypes == docs_df.dtypes and df.count() == 0 for df in filtered_dfs)
        and encoded_df.count() == 0
    )


def test_training_set_excludes_held_out_and_conflicting_labels(spark):
    docs_df = create_documents_df(
        spark,
        [
            (2, "repeated"),
            (3, "contradicted"),
            (4, "unlabelled"),
            (12, "held out"),
            (None, ""),
        ],
    )
    held_out_df = docs_df.filter("crc32(string(doc_id)) % 5 = 0").select("text")
    labels_df = create_df(
        spark,
        "doc_id long, toxic int",
        [(2, 1), (2, 1), (3, 0), (3, 1), (4, None), (12, 1), (None, 1)],
    )
    assert_rows_equal(held_out_df, [("held out",)])
    assert_rows_equal(
        select_training_texts(docs_df, labels_df, "toxic"), [("repeated", 1)]
    )


def test_workspace_cleans_up_on_exit(spark):
    original_conf = spark.conf.getAll
    with Workspace(spark, "test") as workspace:
        bucketed_df = workspace.store_bucketed(spark.range(10), "id")
        files = [to_local_path(uri) for uri in bucketed_df.inputFiles()]
        assert bucketed_df.count() == 10 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert spark.conf.getAll == original_conf
    assert not any(
        table.name.startswith("step_") for table in spark.catalog.listTables()
    )
