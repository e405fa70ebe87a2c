"""Models on payload byte features: format classification and clustering of producer faults."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.binary import body_size
from quayside.functions.byte_profile import FEATURES, byte_profile
from quayside.session import cached, checkpointed, collect_small, create_small_df

MAX_FORMATS = 1_000
TREE_DEPTH = 8

# Cluster faults on byte distribution and length only; the leading bytes hold ids and are excluded.
N_FAULT_FEATURES = FEATURES.index("log_length") + 1
NO_BYTES_CLUSTER = -1


def train_format_model(
    messages: DataFrame, label_col: str, rows_per_label: int = 10_000
) -> PipelineModel:
    """Train a class-balanced decision tree to predict `label_col` from the byte profile of `body`.

    Training uses a hash-based stratified sample of about `rows_per_label` messages per label.
    """
    counts = sorted(
        collect_small(messages.groupBy(label_col).count(), MAX_FORMATS, "formats")
    )
    if not counts:
        fallback = SQLTransformer(
            statement="SELECT *, string(null) AS format FROM __THIS__"
        )
        return PipelineModel([fallback])
    classes = create_small_df(
        messages.sparkSession,
        [
            (name, float(index), max(rows_per_label / count, 1.0), count)
            for index, (name, count) in enumerate(counts)
        ],
        f"{label_col} string, class double, weight double, n_labelled bigint",
    ).withMetadata(
        "class", {"ml_attr": {"type": "nominal", "num_vals": max(len(counts), 2)}}
    )
    is_sampled = F.pmod(F.xxhash64(*messages.columns), "n_labelled") < rows_per_label
    examples = _with_features(
        messages.join(F.broadcast(classes), label_col).filter(is_sampled)
    )
    tree = DecisionTreeClassifier(
        labelCol="class", weightCol="weight", maxDepth=TREE_DEPTH, seed=0
    )
    with cached(examples.select("features", "class", "weight")) as training:
        tree_model = tree.fit(training).setRawPredictionCol("").setProbabilityCol("")
    to_label = IndexToString(
        inputCol="prediction", outputCol="format", labels=[n for n, _ in counts]
    )
    return PipelineModel([tree_model, to_label])


def predict_format(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the column `format`, predicted from `body` alone."""
    return model.transform(_with_features(messages)).select(*messages.columns, "format")


def cluster_faults(
    rejects: DataFrame, n_clusters: int = 12, n_examples: int = 3
) -> DataFrame:
    """Group rejected messages by error, source log and byte-profile cluster.

    K-means runs on deduplicated bodies, so a repeated poison message cannot skew a centroid. Each
    group includes its size and the hex-encoded bodies nearest to its centroid.
    """
    bodies = checkpointed(
        rejects.groupBy("log_name", "error", "body")
        .agg(
            F.count("*").alias("n"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .sortWithinPartitions("log_name", "error", "body")
        .withColumn("look", F.slice(byte_profile("body"), 1, N_FAULT_FEATURES))
    )
    keys = ["cluster_id", "log_name", "error"]
    empty_bodies = bodies.filter(body_size() == 0).withColumn(
        "cluster_id", F.lit(NO_BYTES_CLUSTER)
    )
    clustered = _with_clusters(bodies.filter(body_size() > 0), n_clusters)
    clustered = clustered.unionByName(empty_bodies, allowMissingColumns=True)
    group_stats = clustered.groupBy(*keys).agg(
        F.sum("n").alias("n_messages"),
        F.count("*").alias("n_bodies"),
        F.min(body_size()).alias("min_bytes"),
        F.max(body_size()).alias("max_bytes"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    distance_window = Window.partitionBy(*keys).orderBy("distance", "body")
    examples_sql = (
        "array_compact(sort_array(collect_list((place, hex(body) AS hex))).hex)"
    )
    examples = (
        clustered.withColumn("place", F.row_number().over(distance_window))
        .filter(f"place <= {n_examples}")
        .groupBy(*keys)
        .agg(F.expr(examples_sql).alias("examples_hex"))
    )
    return group_stats.join(examples, keys)


def _with_clusters(bodies: DataFrame, n_clusters: int) -> DataFrame:
    """Cluster on the `look` features, adding `cluster_id` and the squared centroid `distance`."""
    if bodies.isEmpty():
        return bodies.selectExpr("*", "0 AS cluster_id", "0D AS distance")
    points = bodies.withColumn("features", array_to_vector(F.col("look")))
    model = KMeans(k=n_clusters, maxIter=10, seed=0, predictionCol="cluster_id").fit(
        points
    )
    centroids = create_small_df(
        bodies.sparkSession,
        enumerate(centroid.tolist() for centroid in model.clusterCenters()),
        "cluster_id int, centre array<double>",
    )
    distance_sql = " + ".join(
        f"pow(look[{i}] - centre[{i}], 2)" for i in range(N_FAULT_FEATURES)
    )
    clustered = model.transform(points).join(F.broadcast(centroids), "cluster_id")
    return clustered.withColumn("distance", F.expr(distance_sql))


def _with_features(messages: DataFrame) -> DataFrame:
    return messages.withColumn("features", array_to_vector(byte_profile("body")))
