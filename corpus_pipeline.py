"""Training data pipeline: language ID, line deduplication, near-deduplication, decontamination and source mixing.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve
the input schema, recomputing ``n_chars`` when the text changes. The first stage drops texts that are null or
contain no letters, and the third drops duplicate rows. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.decontamination import decontaminate
from millwright.llm.language_id import fit_language_model, identify_language
from millwright.llm.line_dedup import drop_repeated_lines
from millwright.llm.mixing import cyclic_weights, apply_mix_plan, plan_mix
from millwright.llm.near_duplicates import keep_class_representatives, jaccard_classes
from millwright.llm.queries import MIX_SCALE, SOURCE_WEIGHTS, table
from millwright.session import create_session
from millwright.sources.filesystem import exists
from millwright.sources.workspace import ScratchTable

# The predicted language must be more likely than all others combined, and its model must encode the text
# in fewer bits than the raw bytes.
MIN_LANGUAGE_SCORE = 0.5
MAX_BITS_PER_BYTE = 8.0

# Documents that are mostly benchmark text are dropped entirely, since the rest is likely to be the answers.
MAX_CONTAMINATION_RATIO = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents, relabel all documents, and drop low-confidence ones."""
    predictions = identify_language(_pack_columns(docs), fit_language_model(docs))
    is_confident = (F.col("score") > MIN_LANGUAGE_SCORE) & (
        F.col("bits_per_byte") < MAX_BITS_PER_BYTE
    )
    return _unpack_columns(predictions.filter(is_confident), docs, lang="lang_pred")


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in three or more documents, and drop documents with no lines left."""
    cleaned = drop_repeated_lines(_pack_columns(docs)).filter("n_dropped < n_lines")
    return _unpack_columns(cleaned, docs, text="kept_text", n_chars="length(kept_text)")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return keep_class_representatives(docs, jaccard_classes(docs))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents above the contamination threshold."""
    matched = decontaminate(_pack_columns(docs), table(spark, sf_dir, "benchmark"))
    cleaned = matched.filter(
        F.col("n_hit") <= MAX_CONTAMINATION_RATIO * F.col("n_words")
    )
    return _unpack_columns(cleaned, docs, text="kept_text", n_chars="length(kept_text)")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document and ``epoch``, including ``n_words``."""
    mix = apply_mix_plan(
        plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SCALE)
    )
    return mix.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.drop()
        docs = stage_table.rows
        previous_table = stage_table
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting the other columns in a struct so operators can't overwrite them."""
    return docs.select("doc_id", "text", F.expr("struct(* EXCEPT (text)) AS others"))


def _unpack_columns(
    packed_df: DataFrame, docs: DataFrame, **overrides: str
) -> DataFrame:
    """Restore the schema of ``docs``, computing the columns in ``overrides`` from their SQL expressions."""
    columns = {name: F.col("others")[name] for name in docs.columns}
    columns |= {
        name: F.expr(expr) for name, expr in {"text": "text", **overrides}.items()
    }
    return packed_df.select(
        [
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in docs.schema
        ]
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Build the training mix from a data directory and write it as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="folder of the documents and benchmark tables",
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="new folder for the mix"
    )
    args = parser.parse_args(argv)
    spark = create_session("corpus pipeline")
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
