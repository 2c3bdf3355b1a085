"""Queries that apply the LLM operators to a corpus. Each takes a SparkSession and the corpus directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) for a
subset of the documents, and `embeddings` (vec_id, embedding), each stored as `NAME.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    when,
)

from siltline.frames import spread
from siltline.llm import bpe
from siltline.llm.exact_search import to_fixed_point, top_inner_products
from siltline.llm.jaccard import similarity_classes
from siltline.llm.language import fit_languages, identify_languages
from siltline.llm.licenses import scan_licenses
from siltline.llm.line_templates import drop_recurring_lines
from siltline.llm.mixing import MixTargets, fit_mix
from siltline.llm.multiprobe import approximate_neighbours
from siltline.llm.secrets import SECRET_PATTERNS, RANDOM, find_secrets
from siltline.llm.vocabularies import vocabulary_path

WORD_TOKENIZER = "word_bpe_49k.json"
SECRET_SCAN_RANKS = "byte_bpe_50k.tiktoken"
# Mostly clean text, a little junk to expose the model to it, and no toxic content. Large sources are downweighted.
TRAINING_MIX = MixTargets(domains={"clean": 0.95, "junk": 0.05, "toxic": 0.0})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each labelled document to its `domain` in `TRAINING_MIX`, or null if its labels are inconclusive."""
    quality = col("quality")
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(quality == 0, "junk")
        .when(quality == 1, "clean")
    )
    return read_table(spark, data_dir, "labels").select(
        "doc_id", domain.alias("domain")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokens_df = bpe.round_trip(
        spread(_read_texts(spark, data_dir)), vocabulary_path(WORD_TOKENIZER)
    )
    digests = [
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return tokens_df.select("doc_id", "n_tokens", *digests)


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and count the lines removed."""
    return drop_recurring_lines(_read_texts(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts by kind, a digest of pattern matches, all spans as `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        spread(_read_texts(spark, data_dir)), vocabulary_path(SECRET_SCAN_RANKS)
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(RANDOM)).cast("bigint").alias(f"n_{RANDOM}"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the matching sentences."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id", "license_status", "licenses", "license_sentences"
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top 5 other vectors by inner product, quantizing in steps of 1/256."""
    vectors_df = to_fixed_point(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(
        vectors_df, vectors_df.where(col("vec_id") % 50 == 0), k=5
    )


def soft_membership_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and its sampling rate and copy count under `TRAINING_MIX`."""
    mix = fit_mix(
        read_table(spark, data_dir, "documents"),
        quality_domains(spark, data_dir),
        TRAINING_MIX,
    )
    posteriors = [
        col("posteriors")[domain].alias(f"p_{domain}")
        for domain in TRAINING_MIX.domains
    ]
    return mix.documents.select(
        "doc_id", "source", "n_tokens", *posteriors, "rate", "copies"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% of the documents out of training for evaluation."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_languages(docs_df.where(~is_held_out))
    predictions_df = identify_languages(
        spread(docs_df.select("doc_id", "text")), model, keep_text=False
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "phrase_length"
    )


def multiprobe_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find the approximate top 20 other vectors by inner product."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return approximate_neighbours(
        vectors_df, vectors_df.where(col("vec_id") % 20 == 0), k=20
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return similarity_classes(spread(_read_texts(spark, data_dir)))
