"""Gradient-boosted tree classifier for candidate spans, with a calibrated threshold per PII kind.

The trees are trained with MLlib, exported as numeric arrays and evaluated with built-in array functions,
so each text's candidates are scored without exploding its row.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.frames import let
from footfall.llm.pii_candidates import KINDS, candidates, build_candidate_features
from footfall.llm.pii_examples import generate_synthetic_examples
from footfall.storage.scratch import checkpoint, create_scratch_dir

_MIN_OVERLAP = 0.9
_default_model_cache: list["SpanModel"] = []


@dataclass(frozen=True)
class Forest:
    """A tree ensemble flattened to ``(feature, threshold, left, right, value)`` nodes. Leaves point to themselves."""

    nodes: tuple[tuple[int, float, int, int, float], ...]
    roots: tuple[int, ...]
    depth: int

    def probability(self, feature_array: Column) -> Column:
        types = ("int", "double", "int", "int", "double")
        feature, threshold, left, right, value = map(
            _array_literal, zip(*self.nodes), types
        )

        def compute_margin(features: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return F.when(
                    features[feature[node]] <= threshold[node], left[node]
                ).otherwise(right[node])

            levels = _array_literal(range(self.depth), "int")
            leaves = F.transform(
                _array_literal(self.roots, "int"),
                lambda root: F.aggregate(levels, root, descend),
            )
            return F.aggregate(leaves, F.lit(0.0), lambda acc, leaf: acc + value[leaf])

        return 1 / (1 + F.exp(-2 * let(feature_array, compute_margin)))


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble and the minimum probability required to redact each of ``KINDS``."""

    forest: Forest
    thresholds: tuple[float, ...]

    def accepts(self, candidate: Column) -> Column:
        threshold = _array_literal(self.thresholds, "double")[candidate["kind"]]
        return candidate["certain"] | (
            self.forest.probability(build_candidate_features(candidate)) >= threshold
        )


def fit_span_model(
    examples: DataFrame,
    min_precision: float = 0.95,
    num_trees: int = 12,
    max_depth: int = 7,
    max_examples: int = 50_000,
) -> SpanModel:
    """Train on ``(text, spans)`` rows, where ``spans`` lists the ``kind``, ``start`` and ``end`` of each PII value.

    At most ``max_examples`` texts are sampled by hash. A quarter of them are held out as a validation set to
    calibrate each kind's threshold for maximum recall subject to ``min_precision``.
    """
    sample = (
        examples.filter("text IS NOT NULL")
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
    )
    labelled = checkpoint(label_candidates(checkpoint(sample)).filter("NOT certain"))
    is_validation = F.pmod("text_hash", F.lit(4)) == 0
    training = labelled.filter(~is_validation).select(
        array_to_vector("features").alias("features"), "label"
    )
    gbt_model = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.4,
        minInstancesPerNode=3,
        seed=0,
    ).fit(training)
    forest = _extract_forest(examples.sparkSession, gbt_model, max_depth)
    # Collect one row per kind and 1% probability bin.
    bins = (
        labelled.filter(is_validation)
        .groupBy(
            "kind",
            F.floor(100 * forest.probability(F.col("features"))).alias("percent"),
        )
        .agg(F.sum("label").alias("right"), F.count("*").alias("all"))
        .collect()
    )
    bins_by_kind = (
        [row[1:] for row in bins if row["kind"] == kind] for kind in range(len(KINDS))
    )
    return SpanModel(
        forest,
        tuple(
            calibrate_threshold(kind_bins, min_precision) for kind_bins in bins_by_kind
        ),
    )


def default_span_model(spark: SparkSession) -> SpanModel:
    """Return the model trained on synthetic examples. It is input-independent, so it is cached per process."""
    if not _default_model_cache:
        _default_model_cache.append(fit_span_model(generate_synthetic_examples(spark)))
    return _default_model_cache[0]


def label_candidates(examples: DataFrame) -> DataFrame:
    """Return each candidate's features, labelled 1 if its IoU with a true span of its kind reaches ``_MIN_OVERLAP``."""
    kind = F.col("candidate.kind")
    span = F.col("candidate.span")

    def matches_candidate(true_span: Column) -> Column:
        intersection = F.least(true_span["end"], span["end"]) - F.greatest(
            true_span["start"], span["start"]
        )
        union = F.greatest(true_span["end"], span["end"]) - F.least(
            true_span["start"], span["start"]
        )
        return (true_span["kind"] == F.lit(list(KINDS))[kind]) & (
            intersection >= _MIN_OVERLAP * union
        )

    candidate_rows = examples.select(
        "text", "spans", F.explode(candidates(F.col("text"))).alias("candidate")
    )
    return candidate_rows.select(
        F.xxhash64("text").alias("text_hash"),
        kind,
        "candidate.certain",
        build_candidate_features(F.col("candidate")).alias("features"),
        F.coalesce(F.exists("spans", matches_candidate), F.lit(False))
        .cast("double")
        .alias("label"),
    )


def calibrate_threshold(
    bins: Sequence[tuple[int, float, int]], min_precision: float
) -> float:
    """Return the threshold that maximizes recall at ``min_precision`` on ``(percent, positives, total)`` validation bins.

    It lies midway between the lowest accepted and highest rejected bins, and defaults to 0.5 if there are no positives.
    """
    bins = sorted(bins, reverse=True)
    if not any(positives for _, positives, _ in bins):
        return 0.5
    percents, positive_counts, totals = zip(*bins)
    meets_precision = [
        positives >= min_precision * total
        for positives, total in zip(accumulate(positive_counts), accumulate(totals))
    ]
    num_accepted = max(
        (
            count
            for count, is_precise in enumerate(meets_precision, 1)
            if is_precise and positive_counts[count - 1]
        ),
        default=0,
    )
    lowest_accepted = (101, *percents)[num_accepted]
    highest_rejected = (*percents, -1)[num_accepted]
    return (lowest_accepted + highest_rejected + 1) / 200


def _extract_forest(
    spark: SparkSession, gbt_model: GBTClassificationModel, depth: int
) -> Forest:
    """Build a :class:`Forest` by saving the MLlib model and reading its nodes back from Parquet."""
    model_dir = f"{create_scratch_dir(spark)}/trees"
    gbt_model.save(model_dir)
    node_rows = sorted(
        spark.read.parquet(f"{model_dir}/data").collect(),
        key=lambda row: (row[0], row[1]["id"]),
    )
    node_index = {
        (tree, node["id"]): index for index, (tree, node) in enumerate(node_rows)
    }
    nodes, weights = [], gbt_model.treeWeights
    for index, (tree, node) in enumerate(node_rows):
        if node["leftChild"] < 0:
            nodes.append((0, 0.0, index, index, weights[tree] * node["prediction"]))
        else:
            split = (
                node["split"]["featureIndex"],
                node["split"]["leftCategoriesOrThreshold"][0],
            )
            nodes.append(
                (
                    *split,
                    node_index[tree, node["leftChild"]],
                    node_index[tree, node["rightChild"]],
                    0.0,
                )
            )
    return Forest(
        tuple(nodes), tuple(node_index[tree, 0] for tree in range(len(weights))), depth
    )


def _array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal that is sent to Spark as a single string and constant-folded by the optimizer."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(
        f"array<{element_type}>"
    )
