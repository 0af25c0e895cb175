"""Queries that run each corpus operator on a full table and summarize the result as one row per document.

The data directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality) and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.decontamination import decontaminate
from millwright.llm.language_id import fit_language_model, identify_language
from millwright.llm.line_dedup import drop_repeated_lines
from millwright.llm.mixing import cyclic_weights, plan_mix
from millwright.llm.near_duplicates import jaccard_classes
from millwright.llm.ngram_model import fit_ngrams, score_texts
from millwright.llm.quality import fit_quality_model, score_quality
from millwright.llm.search import top_inner_products
from millwright.llm.substring_dedup import remove_repeated_substrings
from millwright.llm.token_counts import count_tokens
from millwright.sources.landing import table_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
TOKENIZER_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching items."""
    return decontaminate(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size, capped at two epochs."""
    docs = table(spark, data_dir, "documents")
    plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SCALE, max_epochs=2)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", _in_fold(1, of=3))
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines that occur in at least three documents, and summarize the removals per document."""
    cleaned = drop_repeated_lines(table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_quality_model(docs, table(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_classes(table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model, holding out a seventh of the documents from training."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, of=7))
    model = fit_ngrams(docs.filter("NOT held_out"))
    train_tokens = F.lit(model[0].tokens).cast("long").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product neighbours of every 50th embedding, after quantizing to steps of 1/256."""
    # Spark's floor would coerce non-finite and huge values to longs. Doubles from 2**52 up are already integral.
    quantize_expr = "transform(embedding, x -> IF(abs(256 * double(x)) < pow(2, 52), floor(256 * double(x)), 256 * double(x)))"
    vectors = table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantize_expr} AS embedding"
    )
    neighbours = top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
    return neighbours.withColumn("score", F.col("score").try_cast("long"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in an earlier document, and summarize the removals per document."""
    return remove_repeated_substrings(table(spark, data_dir, "documents")).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        (_text_byte_length() - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens and flag documents over a 4096-token context. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs_with_counts = count_tokens(table(spark, data_dir, "documents"), model_path)
    over_limit = (F.col("n_tokens") > 4096).alias("over_limit")
    return docs_with_counts.select(
        "doc_id", _text_byte_length().alias("n_bytes"), "n_tokens", over_limit
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _text_byte_length() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
