"""Pipeline that turns raw documents into training tokens.

Filters toxic documents, removes near-duplicates, drops documents contaminated with benchmark text,
then masks PII and tokenizes the rest. Each stage is written to Parquet and read back by the next,
which avoids recomputation and makes its output resilient to executor loss.

No stage truncates text, and empty input produces empty output. Every stage except the last returns
exactly its input columns, regardless of their names.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from roadflow.llm import bpe, decontamination, jaccard_join, pii, toxicity
from roadflow.llm.corpus import write_table
from roadflow.llm.queries import BYTE_TOKENIZER
from roadflow.llm.tables import load, load_documents
from roadflow.llm.vocabulary import tokenizer_path
from roadflow.session import get_or_create_session
from roadflow.sources import files, scratch

_INPUTS = ("doc_id", "text", "lang")


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so operator output columns cannot overwrite them."""
    names = enumerate(docs.columns)
    return docs.toDF(*[name if name in _INPUTS else f"column_{i}" for i, name in names])


def _restore_input_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.select(_alias_passthrough_columns(docs).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold for their language.

    Null text is scored as empty, and a null or missing language uses the default threshold.
    Duplicate rows are either all kept or all dropped.
    """
    scored_df = toxicity.classify(
        _alias_passthrough_columns(docs), load(spark, sf_dir, "labels")
    )
    return _restore_input_columns(docs, scored_df.where(~col("rejected")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group.

    Identical rows are reduced to one, and null IDs sort last. Documents with null text or no words
    are never grouped, so all of them are kept.
    """
    grouped_df = jaccard_join.with_similarity_groups(
        _alias_passthrough_columns(docs), count_links=False
    )
    return _restore_input_columns(docs, grouped_df.where("is_first"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which less than 5% of the words match benchmark text.

    Documents with null or empty text are kept regardless of ID. Duplicate rows are either all kept
    or all dropped.
    """
    scored_df = decontamination.with_contamination(
        _alias_passthrough_columns(docs), load(spark, sf_dir, "benchmark")
    )
    return _restore_input_columns(docs, scored_df.where(~col("contaminated")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sanitise the texts that hold personal data and update their ``n_chars``. No row goes.

    Any other text stays as it is, also a null one, and repeated rows are changed alike.
    """
    has_pii = size("spans") > 0
    sanitized = col("sanitized_text")
    updates = {"text": sanitized, "n_chars": length(sanitized)}
    aliased_df = _alias_passthrough_columns(docs)
    masked_columns = {
        alias: when(has_pii, updates[name]).otherwise(col(alias))
        for name, alias in zip(docs.columns, aliased_df.columns, strict=True)
        if name in updates
    }
    return _restore_input_columns(
        docs, pii.sanitize(aliased_df).withColumns(masked_columns)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return ``doc_id``, ``ids``, ``n_tokens`` and the decoded ``text``.

    Null text produces no token IDs and decodes to an empty string.
    """
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    decoded_df = bpe.with_decoded_text(bpe.with_token_ids(docs, tokenizer), tokenizer)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return decoded_df.select("doc_id", "ids", n_tokens, col("decoded").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to its own subdirectory of ``output_dir``, which defaults to a temporary
    directory scoped to the application. A stage's scratch tables are released once it is written.
    Stages with existing output are skipped, so an interrupted run resumes where it stopped. New
    input therefore requires a new output directory.
    """
    output_dir = output_dir or scratch.new_path(spark, "corpus")
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not files.exists(spark, path):
            staging_dir = files.UniqueFolder(spark, output_dir, f"{name}-draft")
            with scratch.scope(spark):
                write_table(stage(spark, docs, sf_dir), staging_dir.path)
            staging_dir.rename(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument(
        "sf_dir", metavar="tables", help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", metavar="output", help="gets one Parquet table per stage"
    )
    run(get_or_create_session(), **vars(parser.parse_args()))
