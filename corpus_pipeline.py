"""Pipeline that converts raw documents into token IDs for a training mix.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory (see
`siltline.llm.queries`). All stages except the last return only the `documents` columns. Every stage
processes the full document text and returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=s3a://lake/scratch corpus_pipeline.py s3a://lake/corpus s3a://lake/tokens
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from siltline.frames import materialize, spread
from siltline.llm import bpe
from siltline.llm.jaccard import drop_near_duplicates
from siltline.llm.language import fit_languages, identify_languages
from siltline.llm.line_templates import drop_recurring_lines
from siltline.llm.mixing import fit_mix
from siltline.llm.queries import (
    TRAINING_MIX,
    WORD_TOKENIZER,
    quality_domains,
    read_table,
)
from siltline.llm.scratch import scratch_tables
from siltline.llm.vocabularies import vocabulary_path
from siltline.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Match length in bytes. Known languages average about twice this threshold; other scripts and noise fall below it.
MIN_PHRASE_LENGTH = 2.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Set `lang` to the detected language and drop documents whose language cannot be identified.

    The model is fitted on documents with a language label; if there are none, the result is empty. Documents are
    dropped if their text is null, has no letters or ties between two languages. Nulls in other columns and
    duplicate rows are preserved.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    predictions_df = identify_languages(spread(docs), fit_languages(docs))
    is_known_language = (col("score") > 0) & (col("phrase_length") >= MIN_PHRASE_LENGTH)
    return (
        predictions_df.where(is_known_language)
        .withColumn("lang", col("lang_pred"))
        .select(DOCUMENT_COLUMNS)
    )


def drop_boilerplate(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove recurring template lines from all but the first document containing them, and recompute `n_chars`.

    Documents left with null or blank text are dropped. Nulls in other columns and duplicate rows are preserved.
    """
    cleaned_df = drop_recurring_lines(
        docs.select(DOCUMENT_COLUMNS), keep_first=True
    ).where(col("text").rlike(r"\S"))
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest `doc_id` per group.

    Rows with a null ID are dropped. Each document with null or blank text forms its own group.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_to_targets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the domain and source proportions in `TRAINING_MIX`.

    Upsampled documents keep their `doc_id`. Rows with null or blank text are dropped; other nulls are allowed.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return fit_mix(docs, quality_domains(spark, corpus_dir), TRAINING_MIX).resample(
        docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace each row's text with its token `ids` and `n_tokens`. Null or blank text produces no tokens."""
    return bpe.encode(
        spread(docs.select(DOCUMENT_COLUMNS)), vocabulary_path(WORD_TOKENIZER)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_targets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, corpus_dir, "documents")
    *intermediate_stages, last_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark, "corpus-stages") as store:
        for stage in intermediate_stages:
            docs = store(stage(spark, docs, corpus_dir))
        return materialize(last_stage(spark, docs, corpus_dir), "corpus")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
