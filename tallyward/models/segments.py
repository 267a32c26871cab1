"""Patient segmentation by frequency, attendance, payment and recency."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.errors import ConvergenceError
from tallyward.functions import measures as M
from tallyward.sources.storage import materialize

FEATURE_COLUMNS = ("frequency", "attendance", "payment", "recency")
MAX_PASSES = 500

Centroid = Sequence[float]


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index, ``segment``."""
    candidates = [
        F.struct(
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(FEATURE_COLUMNS, centroid)
            ).alias("distance"),
            F.lit(index).alias("segment"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def _fit_centroids(points: DataFrame, count: int, seed: int) -> list[Centroid]:
    """Fit k-means centroids to distinct weighted points, ensuring that no cluster is empty."""
    first_points = points.select(*FEATURE_COLUMNS).take(count + 1)
    if len(first_points) <= count:
        return sorted(map(tuple, first_points)) or [(0.0,) * len(FEATURE_COLUMNS)]

    vectors = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(points)
    model = KMeans(
        k=count, weightCol="count", seed=seed, maxIter=MAX_PASSES, tol=1e-3
    ).fit(vectors)
    if model.summary.numIter >= MAX_PASSES:
        raise ConvergenceError(
            f"Patient segments did not settle in {MAX_PASSES} passes"
        )
    centroids = sorted(
        tuple(map(float, centroid)) for centroid in model.clusterCenters()
    )

    # K-means can leave a cluster empty. Reseed it at the point farthest from its nearest centroid.
    while True:
        assigned = points.select(
            *FEATURE_COLUMNS, _nearest_centroid(centroids).alias("nearest")
        )
        farthest_point = F.max(F.struct("nearest.distance", *FEATURE_COLUMNS))
        farthest_by_segment = dict(
            assigned.groupBy("nearest.segment").agg(farthest_point).collect()
        )
        if len(farthest_by_segment) == count:
            return centroids
        centroids = sorted(
            [
                *(centroids[index] for index in farthest_by_segment),
                max(farthest_by_segment.values())[1:],
            ]
        )


def segment_patients(data: DataFrame, count: int = 5, seed: int = 42) -> DataFrame:
    """Return each patient's features and segment, numbered by ascending visit frequency.

    The four features are scaled to equal variance. Patients with identical features enter k-means
    as a single weighted point, which makes the training set much smaller than the patient table.
    """
    patients = materialize(
        data.groupBy("patient_id").agg(
            M.rows().alias("visits"),
            (M.attended() / M.rows()).alias("attended_share"),
            (F.count_if(F.col("payment_status") == M.PAID) / M.rows()).alias(
                "paid_share"
            ),
            F.max(F.unix_date("appointment_date")).alias("last_day"),
        )
    )
    # Rows with a null patient_id are not clustered, but still count towards the latest date.
    has_patient_id = F.col("patient_id").isNotNull()
    features = [
        F.log("visits"),
        F.col("attended_share"),
        F.col("paid_share"),
        F.col("last_day"),
    ]
    masked_features = [F.when(has_patient_id, feature) for feature in features]
    last_day, *stddevs = patients.agg(
        F.max("last_day"),
        *[F.when(F.min(x) < F.max(x), F.stddev_pop(x)) for x in masked_features],
    ).first()

    recency = (last_day or 0) - F.col("last_day")
    scaled_features = {
        name: feature / stddev if stddev else F.lit(0.0)
        for name, feature, stddev in zip(
            FEATURE_COLUMNS, [*features[:-1], recency], stddevs
        )
    }
    features_df = patients.filter(has_patient_id).withColumns(
        {"recency_days": recency, **scaled_features}
    )
    centroids = _fit_centroids(
        materialize(features_df.groupBy(*FEATURE_COLUMNS).count()), count, seed
    )
    segment = _nearest_centroid(centroids)["segment"].alias("segment")
    return features_df.select(
        "patient_id", "visits", "attended_share", "paid_share", "recency_days", segment
    )
