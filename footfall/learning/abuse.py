"""Supervised and unsupervised abuse scoring based on client behaviour."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import MINUTE, floor_to_multiple
from footfall.functions.pages import LOGIN_PATH, SEARCH_PATH
from footfall.operators.requests import filter_known_clients
from footfall.storage.scratch import checkpoint, checkpoint_with_metrics

# Each feature is the fraction of a client's requests that match the predicate.
_RATIO_FEATURES = {
    "error_share": "is_error",
    "post_share": "method = 'POST'",
    "asset_share": "NOT is_page",
    "thread_share": "thread_id IS NOT NULL",
    "search_share": f"path = '{SEARCH_PATH}'",
    "login_share": f"path = '{LOGIN_PATH}'",
    "no_referrer_share": "referrer IS NULL",
    "bare_agent_share": "agent IS NULL OR NOT contains(agent, '(')",
    "crawler_agent_share": "contains(agent, 'http')",
}
# Per-client aggregates that are log-transformed into features.
_MAGNITUDE_FEATURES = {
    "requests": "sum(num)",
    "peak_per_minute": "max(num)",
    "pages_per_minute": "avg(num - asset_share)",
    "mean_millis": "sum(millis) / sum(num)",
    "mean_bytes_sent": "sum(bytes_sent) / sum(num)",
}
FEATURES = [*_RATIO_FEATURES, *_MAGNITUDE_FEATURES]

_BINS_PER_UNIT = 20


def build_client_features(requests: DataFrame) -> DataFrame:
    """Return each ``client`` with its request count ``num`` and :data:`FEATURES`. No feature uses the IP address."""
    per_minute = (
        filter_known_clients(requests)
        .groupBy("client", floor_to_multiple("second", MINUTE))
        .agg(
            F.count("*").alias("num"),
            F.expr("sum(double(millis)) AS millis"),
            F.expr("sum(double(bytes_sent)) AS bytes_sent"),
            *(
                F.expr(f"count_if({predicate}) AS {name}")
                for name, predicate in _RATIO_FEATURES.items()
            ),
        )
    )
    return per_minute.groupBy("client").agg(
        F.sum("num").alias("num"),
        *(F.expr(f"sum({name}) / sum(num) AS {name}") for name in _RATIO_FEATURES),
        *(
            F.expr(f"log1p(coalesce({agg_expr}, 0)) AS {name}")
            for name, agg_expr in _MAGNITUDE_FEATURES.items()
        ),
    )


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return ``(client, label)`` from the latest non-null verdict for each IP address."""
    by_client = verdicts.filter("abusive IS NOT NULL").groupBy(
        F.col("ip").alias("client")
    )
    return by_client.agg(
        F.max_by("abusive", F.struct("reviewed_at", "verdict_id")).alias("label")
    )


def compute_abuse_scores(
    requests: DataFrame, verdicts: DataFrame, held_out: Column
) -> DataFrame:
    """Return each client's ``label``, ``held_out`` flag and predicted abuse probability as ``score``.

    Fits a logistic regression on labelled clients, reserving the held-out ones for evaluation.
    If the training set lacks either class, all clients get the same score.
    """
    clients = build_client_features(requests).join(
        get_latest_verdicts(verdicts), "client", "left"
    )
    clients, class_counts = checkpoint_with_metrics(
        clients.withColumn("held_out", held_out),
        abusive=F.expr("count_if(label AND NOT held_out)"),
        harmless=F.expr("count_if(NOT label AND NOT held_out)"),
    )
    if class_counts["abusive"] and class_counts["harmless"]:
        training = clients.filter("label IS NOT NULL AND NOT held_out").select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            F.col("label").cast("double"),
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        # Round to six decimals so floating-point noise from task ordering does not change scores between runs.
        terms = [
            f"{weight:.6f}D * {name}"
            for weight, name in zip(model.coefficients, FEATURES)
        ]
        score = F.expr(
            f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))"
        )
    else:
        score = F.lit(
            (class_counts["abusive"] + 1)
            / (class_counts["abusive"] + class_counts["harmless"] + 2)
        )
    return clients.select("client", "label", "held_out", score.alias("score"))


def compute_anomaly_scores(requests: DataFrame) -> DataFrame:
    """Return each client's request count, anomaly ``score`` and most anomalous feature as ``trait``.

    The score sums each feature's negative log empirical tail probability (Li et al., 2022). This
    needs no labels or feature scaling, and an attack cannot mask itself by inflating the variance.
    Features are ratios or logarithms, so their histograms have fewer than a thousand bins each
    and can be broadcast.
    """
    values = checkpoint(build_client_features(requests)).unpivot(
        ["client", "num"], FEATURES, "trait", "value"
    )
    binned = values.withColumn("bin", F.floor(F.col("value") * _BINS_PER_UNIT))
    feature_window = Window.partitionBy("trait")
    tail_count = F.least(
        F.sum("count").over(feature_window.orderBy("bin")),
        F.sum("count").over(feature_window.orderBy(F.desc("bin"))),
    )
    surprisal = F.log(F.sum("count").over(feature_window) / tail_count).alias(
        "surprise"
    )
    bin_scores = (
        binned.groupBy("trait", "bin").count().select("trait", "bin", surprisal)
    )
    return (
        binned.join(F.broadcast(bin_scores), ["trait", "bin"])
        .groupBy("client", "num")
        .agg(
            F.round(F.sum("surprise"), 6).alias("score"),
            F.max_by("trait", F.struct("surprise", "trait")).alias("trait"),
        )
    )
