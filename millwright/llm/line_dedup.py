"""Remove lines that many documents share, such as menus, footers and licence notices. Built-in functions only."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.tasks import column, temp_column_name, row_key, join_by_row_key
from millwright.operators.skew import salted_join
from millwright.sources.workspace import ScratchTable

# Two 64-bit hashes stand for a line. One alone would collide among the lines of a large crawl.
_HASH_COLUMNS = ["high", "low"]


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The documents with ``kept_text``, ``n_lines`` and ``n_dropped``, which replace columns of those names.

    Texts are split at line feeds. Lines compare without outer ASCII white space and without the case
    of A to Z. A line of at least ``min_length`` code points that at least ``min_documents`` documents
    hold stays only in the one with the largest id. All other lines stay as they are, in order.

    A null or empty text is one empty line. Rows that share an id count as one document, and a row
    without an id takes no part and keeps its lines. Every row comes back, and an empty table gives none.

    Only hashes and positions of lines are shuffled, counted in two steps and joined with a salt, so a
    line may be in every document. The texts move once, to meet the positions that they lose.
    """
    lines = F.split(F.coalesce(column(text_column), F.lit("")), "\n")
    places = ScratchTable(
        docs.select(*row_key(id_column, text_column), lines.alias("lines"))
        .filter("id IS NOT NULL")
        .select(
            "id", "text_hash", F.posexplode_outer("lines").alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(whitespace)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", _ascii_lower(F.col("line")))
        .selectExpr(
            "id",
            "text_hash",
            "position",
            "xxhash64(0, line) AS high",
            "xxhash64(1, line) AS low",
        )
    ).rows
    repeated = (
        places.groupBy(_HASH_COLUMNS)
        .agg(F.count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
    )
    dropped = (
        salted_join(places, repeated, _HASH_COLUMNS)
        .filter("id != keeper")
        .groupBy("id", "text_hash")
        .agg(F.collect_set("position").alias("positions"))
    )

    losses = temp_column_name()
    own_lines = temp_column_name()
    lost = F.coalesce(F.col(losses)["positions"], F.array())
    kept = F.array_except(F.sequence(F.lit(0), F.size(own_lines) - 1), lost)
    results = {
        "kept_text": F.array_join(
            F.transform(kept, lambda position: F.get(own_lines, position)), "\n"
        ),
        "n_lines": F.size(own_lines).cast("long"),
        "n_dropped": F.size(lost).cast("long"),
    }
    joined = join_by_row_key(docs, dropped, losses, id_column, text_column)
    return (
        joined.withColumn(own_lines, lines).withColumns(results).drop(losses, own_lines)
    )


def _ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. ``lower`` is much faster than ``translate``, and the same on plain ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
