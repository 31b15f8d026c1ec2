"""Test the pipeline end to end, and each operator on empty tables and column name collisions."""

import pytest
from pyspark.sql.functions import lit, raise_error
from tokenizers import Tokenizer

import corpus_pipeline
from roadflow.llm import (
    bpe,
    chunk_dedup,
    decontamination,
    jaccard_join,
    pii,
    repetition,
    suffix_dedup,
    toxicity,
)
from roadflow.llm.queries import BYTE_TOKENIZER
from roadflow.llm.vocabulary import tokenizer_path
from roadflow.sources.tables import create_literal_df
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import documents, replace_random_words, insulting, prose


def make_auxiliary_df(docs_df, rows, schema):
    return create_literal_df(docs_df.sparkSession, rows, schema)


OPERATORS = {
    "personal data": pii.sanitize,
    "similarity groups": jaccard_join.with_similarity_groups,
    "repetition": repetition.with_repetition_verdicts,
    "contamination": lambda docs_df: decontamination.with_contamination(
        docs_df,
        make_auxiliary_df(docs_df, [(1, "write to")], "item_id long, text string"),
    ),
    "suffixes": suffix_dedup.remove_repeated_substrings,
    "toxicity": lambda docs_df: toxicity.classify(
        docs_df, make_auxiliary_df(docs_df, [(1, 1), (3, 0)], "doc_id long, toxic int")
    ),
    "chunks": chunk_dedup.remove_repeated_chunks,
    "tokens": lambda docs_df: bpe.with_token_ids(
        docs_df, tokenizer_path(BYTE_TOKENIZER)
    ),
}
INTERNAL_COLUMN_NAMES = [
    "doc",
    "row",
    "key",
    "digest",
    "size",
    "first",
    "found",
    "start",
    "toxic",
    "a.b c",
]


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_tables_and_column_name_collisions(spark, name):
    text = f"write to jo@example.org {prose(0, 80)}"
    docs_df = documents(spark, [(1, text), (2, text), (3, "other")])
    docs_df = docs_df.withColumn("lang", lit(None).cast("string"))
    empty_df = OPERATORS[name](docs_df.limit(0))
    assert empty_df.collect() == []
    output_columns = empty_df.columns[len(docs_df.columns) :]
    extra_columns = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, *map(str.upper, output_columns)], lit("mine")
    )
    result_df = OPERATORS[name](docs_df.withColumns(extra_columns))
    assert (
        result_df.select(output_columns).dtypes
        == empty_df.select(output_columns).dtypes
    )
    assert_rows(
        result_df.toArrow().select(INTERNAL_COLUMN_NAMES),
        [("mine",) * len(INTERNAL_COLUMN_NAMES)] * 3,
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_all_null_rows(spark, name):
    docs_df = create_literal_df(
        spark, [(None, None, None)] * 2, "doc_id long, text string, lang string"
    )
    first, second = (
        OPERATORS[name](docs_df).drop(*docs_df.columns, "component_id").collect()
    )
    assert first == second and None not in tuple(first)


def make_full_rows(docs):
    for doc_id, text in docs:
        yield doc_id, text, None, "web", None if text is None else len(text), "mine", 7


def write_tables(spark, data_dir, docs):
    base_schema = "doc_id long, text string, lang string, source string, n_chars long"
    tables = {
        "documents": (make_full_rows(docs), f"{base_schema}, score string, spans int"),
        "labels": (
            [(doc_id, doc_id % 2) for doc_id in range(120)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(0, prose("exam", 30))], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_literal_df(spark, rows, schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_pipeline_resumes_after_failure_and_applies_every_stage(
    spark, tmp_path, byte_tokenizer, monkeypatch
):
    clean_docs = [(doc_id, prose(doc_id, 90)) for doc_id in range(0, 120, 2)] + [
        (303, "ka lo " * 60_000)
    ]
    edge_cases = [
        (None, prose("no id", 60)),
        (300, None),
        (301, ""),
        (302, prose("twice", 60)),
    ]
    # The address is synthetic. The two preceding words occur nowhere else, so they identify it.
    pii_doc = (200, "write to jo@example.org")
    masked_doc = (200, "[REMOVED] t* [EMAIL]")
    contaminated_doc = (201, f"{prose('essay', 90)} {prose('exam', 30)}")
    duplicates = [
        (202, clean_docs[0][1]),
        (203, replace_random_words(clean_docs[1][1], 0, 1)),
        edge_cases[-1],
    ]
    toxic_docs = [(doc_id, insulting(doc_id, 90)) for doc_id in range(1, 140, 2)]
    input_dir = write_tables(
        spark,
        tmp_path,
        [*duplicates, *clean_docs, *edge_cases, pii_doc, contaminated_doc, *toxic_docs],
    )

    def fail_stage(spark, docs_df, sf_dir):
        return docs_df.select(raise_error("text").cast("string").alias("text"))

    # The first run fails while writing the third stage. The retry must not recompute the first two.
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out")
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    tokens_df = corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out")

    expected_by_stage = {
        "toxicity": [*clean_docs, *edge_cases, pii_doc, contaminated_doc, *duplicates],
        "near_duplicates": [*clean_docs, *edge_cases, pii_doc, contaminated_doc],
        "decontamination": [*clean_docs, *edge_cases, pii_doc],
        "personal_data": [*clean_docs, *edge_cases, masked_doc],
    }
    for stage, docs in expected_by_stage.items():
        assert_rows(spark.read.parquet(f"{tmp_path}/out/{stage}"), make_full_rows(docs))
    decode = Tokenizer.from_file(byte_tokenizer).decode
    decoded = [
        (doc_id, decode(ids))
        for doc_id, ids in collect_rows(tokens_df.select("doc_id", "ids"))
    ]
    assert sorted(decoded, key=repr) == sorted(
        [(doc_id, text or "") for doc_id, text in expected_by_stage["personal_data"]],
        key=repr,
    )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
