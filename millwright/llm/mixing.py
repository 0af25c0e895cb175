"""Mix sources to target weights, each cut at its exact budget. Built-in functions only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.tasks import column
from millwright.operators.skew import (
    with_running_totals,
    salted_join,
    with_range_slices,
)
from millwright.sources.workspace import ScratchTable

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# A source's cut is a row of under 200 bytes, so this many are a broadcast of at most 20 MB.
_MAX_BROADCAST_SOURCES = 100_000

Weights = DataFrame | Mapping[str | None, float]


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """A ``weight`` for each ``source``, repeating ``cycle`` over the sources by code point, null last."""
    sources = docs.select(
        column(source_column).cast("string").alias("source")
    ).distinct()
    order = ["unnamed", "source"]
    sliced = with_range_slices(sources.withColumn("unnamed", F.isnull("source")), order)
    ranked = with_running_totals(sliced, [], order, n="1")
    turn = ((F.col("running_n") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), turn).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``taken``, which replace columns of those names.

    The sources share ``scale`` times the size of the corpus by their ``weights``, a mapping or a table
    of ``source`` and ``weight``. No target exceeds ``max_epochs`` times its source; the excess is
    shared anew among the others. ``size`` counts words, unless an expression such as a token count is given.

    A source's budget is its target, rounded. It is met with whole epochs and then with documents in
    hash order, the last of which is taken in part. ``taken`` counts repeats, and adds up to the budget
    exactly, unless the cut falls on identical rows: those share the rest evenly, rounded down.

    A null text has size 0, null is a source of its own, and a source without a positive weight gets
    nothing. Ids only feed the hash, so they may repeat or be null. An empty table gives no rows.

    Only keys and sizes are range-sorted and summed, so one source may be most of the corpus. Each
    document then compares its key with its source's cut, and no text needs to move.
    """
    if size is None:
        size = F.regexp_count(column(text_column), F.lit(_WORD))
    keyed = docs.select(
        F.struct("*").alias("document"),
        _source_key(column(source_column)),
        F.xxhash64(F.lit(seed), column(id_column), column(text_column)).alias("key"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    sizes = keyed.groupBy("source", "key").agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")
    )
    sizes = ScratchTable(sizes).rows
    budgets = _compute_source_budgets(
        sizes, _build_weight_table(docs, weights), scale, max_epochs
    )

    summed = with_running_totals(
        with_range_slices(sizes, ["source", "key"]), ["source"], ["key"], size="size"
    )
    left_over = F.col("remainder") - (F.col("running_size") - F.col("size"))
    few_sources = budgets.count() <= _MAX_BROADCAST_SOURCES

    def with_source(rows: DataFrame, facts: DataFrame) -> DataFrame:
        return (
            rows.join(F.broadcast(facts), "source")
            if few_sources
            else salted_join(rows, facts, ["source"])
        )

    cuts = (
        with_source(summed, budgets)
        .filter((left_over >= 0) & (left_over < F.col("size")))
        .withColumn("left_over", left_over)
        .selectExpr("source", "key AS cut_key", "left_over DIV copies AS cut_share")
    )
    planned = with_source(
        keyed, ScratchTable(budgets.join(cuts, "source", "left")).rows
    )
    last_epoch = "CASE WHEN key < cut_key THEN size WHEN key = cut_key THEN least(size, cut_share) ELSE 0 END"
    results = ("size", "source_size", "target", "taken")
    own = (
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in results
    )
    return planned.withColumn("taken", F.expr(f"epochs * size + {last_epoch}")).select(
        *own, *results
    )


def apply_mix_plan(plan: DataFrame, text_column: str = "text") -> DataFrame:
    """Carry out a plan made in words: one row per document and ``epoch`` (from 0), with its ``n_words``.

    The document at a source's cut ends after its last taken word. Documents with nothing taken go.
    """
    text = column(text_column)
    size = F.col("size")
    taken = F.col("taken")
    epochs = F.when(
        taken > 0, F.sequence(F.lit(0), F.expr("(taken - 1) DIV size").cast("int"))
    )
    shortened = F.array_join(
        F.slice(F.split(text, _WORD_END), 1, F.col("n_words").cast("int")), ""
    )
    return (
        plan.withColumn("epoch", F.explode(epochs))
        .withColumn("n_words", F.least(size, taken - F.col("epoch") * size))
        .withColumn(
            text_column, F.when(F.col("n_words") < size, shortened).otherwise(text)
        )
        .drop("size", "source_size", "target", "taken")
    )


def _source_key(source: Column) -> Column:
    """A key of fixed width that is never null, however long or missing the source's name is."""
    return F.unhex(F.coalesce(F.md5(source.cast("string")), F.lit(""))).alias("source")


def _build_weight_table(docs: DataFrame, weights: Weights) -> DataFrame:
    if not isinstance(weights, DataFrame):
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            pairs, "source string, weight double"
        )
    return weights.groupBy(_source_key(F.col("source"))).agg(
        F.max("weight").cast("double").alias("weight")
    )


def _compute_source_budgets(
    sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Each source's target, as whole ``epochs`` and a ``remainder``.

    A target is its weight times a common level, up to its ceiling. The level rises until no further
    source reaches its ceiling, with one aggregate over the sources per step.
    """
    sources = ScratchTable(
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    ).rows
    ceiling = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level, full_before = 0.0, -1
    while True:
        is_full = ceiling <= weight * level
        total, full, settled, open_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_full),
            F.sum(F.when(is_full, ceiling)),
            F.sum(F.when(~is_full, weight)),
        ).first()
        if full <= full_before or not open_weight:
            break
        level = (scale * total - (settled or 0)) / open_weight
        full_before = full
    return sources.withColumn("target", F.least(weight * level, ceiling)).selectExpr(
        "source",
        "source_size",
        "target",
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS remainder",
    )
