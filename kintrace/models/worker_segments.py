"""K-means segmentation of field workers by their rates of offers, tests and failed visits."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit

from kintrace.storage.workspace import materialize

SHARE_COLUMNS = {
    "offered_share": "offered",
    "tested_share": "tested",
    "not_found_share": "not_found",
}

_NUM_RESTARTS = 20


def segment_workers(caseloads: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each worker's three shares and k-means `segment`.

    No segment is empty, and workers with identical shares are assigned to the same segment.
    """
    shares = [
        (col(count) / col("contacts")).alias(share)
        for share, count in SHARE_COLUMNS.items()
    ]
    workers = materialize(caseloads.select("us", "allocatedToUserName", *shares))
    point = array(*SHARE_COLUMNS)
    distinct_points = sorted(
        row[0] for row in workers.select(point).distinct().take(num_segments + 1)
    )
    if len(distinct_points) <= num_segments:
        point_index = (
            array_position(lit(distinct_points).cast("array<array<double>>"), point) - 1
        )
        return workers.withColumn("segment", point_index.cast("int"))
    features_df = workers.withColumn("features", array_to_vector(point))
    # In rare cases an initialisation leaves a cluster empty, so retry with a different seed.
    for seed in range(_NUM_RESTARTS):
        model = KMeans(
            k=num_segments, seed=seed, maxIter=200, predictionCol="segment"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"{_NUM_RESTARTS} starts of k-means all left one of {num_segments} segments empty"
    )
