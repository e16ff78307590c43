"""Mix sources to target weights by upsampling and downsampling whole documents.

If a source's target is 1.3 times its size, each document gets one copy, plus a second with
probability 0.3. The probabilities are rounded with the pivotal method (Deville and Tillé, 1998):
expected words are randomly reallocated between two undecided documents, preserving their sum and
each one's expectation, so that one is selected or rejected. The other is paired with the next
document. Each node of a tree does this for a bounded number of documents and passes its one
undecided document to its parent. A source therefore ends within half a document of its target,
avoiding the variance of independent sampling.
"""

from collections import deque
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from motionlake.common.joins import KeyedAggregate, join_null_safe
from motionlake.functions.columns import ceil_div
from motionlake.llm.corpus import WORD, deduplicate_by_id, stage, select_texts
from motionlake.operators.blocks import accumulate

# Approximate size of a group of small documents, relative to the large document it is paired with.
SIZE_CLASS_RATIO = 4

# A DataFrame with ``source`` and ``weight`` columns, or the equivalent mapping.
Weights = DataFrame | Mapping[str | None, float]


class SizedCorpus:
    """Corpus word counts: each document's ``size`` in ``rows``, and source totals in ``sources``.

    Null is treated as a separate source, a null text has size 0, and duplicate rows count once.
    Sources may have any cardinality, such as one per host in a web crawl.
    """

    def __init__(self, docs: DataFrame):
        doc_sizes = deduplicate_by_id(
            select_texts(docs, col("source").cast("string")), "source"
        ).select(
            "doc_id",
            "source",
            regexp_count("text", lit(WORD)).cast("long").alias("size"),
        )
        self.rows = stage(doc_sizes, "document-sizes")
        totals = F.sum("size").alias("source_size"), count("*").alias("n_documents")
        self.sources = stage(self.rows.groupBy("source").agg(*totals), "source-sizes")

    def repeating_weights(self, weights: Sequence[float]) -> DataFrame:
        """Assign ``weights`` round-robin to the sources, ordered by code point with null last."""
        sort_cols = ["is_null", "source"]
        source_names = self.sources.select(
            col("source").isNull().alias("is_null"), "source"
        )
        # Range boundaries are resampled on every run, so materialize the partitions before counting.
        partitioned = source_names.repartitionByRange(*sort_cols).withColumn(
            "range", spark_partition_id()
        )
        ranked = accumulate(
            stage(partitioned, "sources"), [], sort_cols, col("range"), F.sum, n=lit(1)
        )
        weight_index = coalesce("n_before", lit(0)) % len(weights)
        weight = get(
            lit([float(weight) for weight in weights]), weight_index.cast("int")
        )
        return ranked.select("source", weight.alias("weight"))


def capped_targets(
    sources: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its weighted share of ``budget`` times the total ``source_size``.

    Targets are capped at ``max_epochs`` times the source's size. The excess is redistributed by
    weight, and is dropped only when all sources are capped. A source without a positive weight gets
    a target of 0, and a source with several weights uses the largest.
    """
    if isinstance(weights, Mapping):
        columns = pa.array(list(weights), pa.string()), pa.array(
            weights.values(), pa.float64()
        )
        weights = sources.sparkSession.createDataFrame(
            pa.table(columns, ["source", "weight"])
        )
    weight = col("weight")
    size = col("source_size")
    weights = (
        weights.filter(weight > 0).groupBy("source").agg(F.max(weight).alias("weight"))
    )
    sources = stage(
        join_null_safe(sources, weights, ["source"], "left"), "source-weights"
    )

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    words_per_weight, cap = 0.0, max_epochs * size
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining_words, remaining_weight = sources.agg(
            budget * F.sum(size)
            - max_epochs * F.sum(when(is_capped, size).otherwise(0)),
            # Sum as decimals because, unlike with doubles, the result doesn't depend on row order.
            F.sum(when(~is_capped, weight).cast("decimal(38, 18)")).cast("double"),
        ).first()
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            target = (
                when(is_capped, cap)
                .when(~is_capped, words_per_weight * weight)
                .otherwise(0.0)
            )
            return sources.withColumn("target", target).drop("weight")
        words_per_weight = remaining_words / remaining_weight


def plan_mix(
    corpus: SizedCorpus,
    weights: Weights,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``n_copies``.

    A document without words gets no copies, and none gets more than ``max_epochs``. Random draws
    are hashes of ``seed`` and ``doc_id``, so results are deterministic across reruns, task retries
    and partitionings. Each tree node holds about ``fan_in`` documents, regardless of source size.
    """
    epochs = col("target") / greatest("source_size", lit(1))
    rates = capped_targets(corpus.sources, weights, budget, max_epochs).withColumns(
        {
            "n_copies": floor(epochs),
            "chance": epochs % 1,
            "node": ceil_div("n_documents", fan_in),
        }
    )
    rates = KeyedAggregate(rates.drop("n_documents"), ["source"])
    has_words = (col("size") > 0).cast("int")
    doc_rates = rates.join_to(corpus.rows, col("doc_id")).withColumns(
        {
            "n_copies": col("n_copies") * has_words,
            "chance": col("chance") * has_words,
            "node": pmod(xxhash64(lit(seed), "doc_id"), col("node")),
        }
    )
    rounded = _round_probabilities(
        doc_rates, rates.rows.agg(F.max("node")).first()[0] or 1, seed, fan_in
    )
    n_copies = col("n_copies") + F.round("chance").cast("long")
    return rounded.select(
        "doc_id", "source", "size", "source_size", "target", n_copies.alias("n_copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, with one row per planned copy, numbered from 1 in ``copy``.

    An existing ``copy`` column is replaced. Duplicate input rows count as one document.
    """
    copies = plan.filter(col("n_copies") > 0).select(
        "doc_id", explode(sequence(lit(1), col("n_copies").cast("int"))).alias("copy")
    )
    # Repartition by ID so every output file mixes all sources, regardless of input order.
    return (
        deduplicate_by_id(docs.drop("copy"), "source")
        .repartition("doc_id")
        .join(copies, "doc_id")
    )


def _round_probabilities(
    doc_rates: DataFrame, n_nodes: int, seed: int, fan_in: int
) -> DataFrame:
    """Round every ``chance`` to 0 or 1, leaving at most one fractional value per source."""
    draw = pmod(xxhash64(lit(seed), "doc_id", lit(n_nodes)), lit(2**52)) / 2**52
    doc_rates = doc_rates.withColumn("draw", draw)
    rounded = doc_rates.groupBy("source", "node").applyInArrow(
        _round_node, doc_rates.schema.toNullable()
    )
    if n_nodes == 1:
        return rounded
    rounded = stage(rounded, "rounded-chances")
    is_decided = col("chance").isin(0.0, 1.0)
    undecided = rounded.filter(~is_decided).withColumn(
        "node", expr(f"node div {fan_in}")
    )
    return rounded.filter(is_decided).unionByName(
        _round_probabilities(undecided, -(-n_nodes // fan_in), seed, fan_in)
    )


def _round_node(node: pa.Table) -> pa.Table:
    """Round a node's probabilities, largest document first, so the undecided one tends to be small."""
    node = node.sort_by([("size", "descending"), ("doc_id", "ascending")])
    probs = pivotal_sample(
        *(node[name].to_pylist() for name in ("size", "chance", "draw"))
    )
    return node.set_column(node.column_names.index("chance"), "chance", pa.array(probs))


def pivotal_sample(
    sizes: list[int], probs: list[float], draws: list[float]
) -> list[float]:
    """Round all but at most one probability to 0 or 1, preserving the size-weighted sum.

    A document paired only with much smaller ones would stay undecided until the end and then
    distort its source's total. It is instead paired with a group of them, sampled as a single unit.
    """
    probs, draws = list(probs), iter(draws)
    undecided = deque(row for row, prob in enumerate(probs) if 0 < prob < 1)
    while len(undecided) > 1:
        first, group = undecided.popleft(), [undecided.popleft()]
        size = sizes[first]
        group_size = sizes[group[0]]
        group_prob = probs[group[0]]
        if 2 * group_size < size:
            while (
                undecided
                and probs[undecided[0]] == group_prob
                and group_size < SIZE_CLASS_RATIO * size
            ):
                group.append(undecided.popleft())
                group_size += sizes[group[-1]]
        probs[first], new_group_prob = _pivotal_step(
            size, probs[first], group_size, group_prob, next(draws)
        )
        for row in group:
            probs[row] = new_group_prob
        undecided.extendleft(
            row for row in reversed([first, *group]) if 0 < probs[row] < 1
        )
    return probs


def _pivotal_step(
    size: int, prob: float, other_size: int, other_prob: float, draw: float
) -> tuple[float, float]:
    """Move expected words to a randomly chosen side, up to its size, and return both probabilities."""
    expected_words = size * prob + other_size * other_prob
    max_words = min(expected_words, size)
    other_max_words = min(expected_words, other_size)
    min_words = expected_words - other_max_words
    if draw * (max_words - min_words) < size * prob - min_words:
        return max_words / size, min((expected_words - max_words) / other_size, 1.0)
    return min(min_words / size, 1.0), other_max_words / other_size
