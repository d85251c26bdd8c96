"""Shopper segmentation by campaign response: segment sales, features, k-means training and scoring.

A segment is (age band, VIP flag, family size, occupation). Features are built
per measured campaign and segment; the model is a Spark ML ``Pipeline`` so the
encoding, imputation and scaling learnt in training are reused when scoring.

A model is saved under a name, a folder. Each fit gets a folder of its own in it
and one row in its list of fits, so training again never touches an earlier fit,
and the name stands for the latest one.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from promolift.functions.columns import age_band
from promolift.operators.campaigns import RC, product_campaign_cost, window_days
from promolift.operators.warehouse import OFFLINE_COSTS
from promolift.session import materialize

SEGMENT = ["age_group", "is_vip_membership", "family_size", "occupation"]
FEATURE_COLUMNS = [
    RC, *SEGMENT, *OFFLINE_COSTS, "total_campaign_cost", "baseline_revenue", "campaign_revenue",
    "incremental_revenue",
]
NUMERIC_FEATURES = [
    "is_vip_membership", "family_size", *OFFLINE_COSTS, "total_campaign_cost", "baseline_revenue",
    "campaign_revenue", "incremental_revenue",
]
CATEGORICAL_FEATURES = ["age_group", "occupation"]
K = 5
SEED = 42
TRAINING_PARTITIONS = 4


def segment_period_sales(sales_detail: DataFrame, product_daily: DataFrame, windows: DataFrame) -> DataFrame:
    """In-store sales per (campaign, period, product, segment) over the baseline and post windows.

    Within the measured campaign's own days, each sale takes the discount of
    every campaign live for its product that day (once per campaign entry, not
    per sales channel). All other sales count once with discount 0.
    """
    span = windows.select(F.col("campaign_id").alias(RC), "campaign_start", "campaign_end")
    live = F.col("date").between(F.col("campaign_start"), F.col("campaign_end"))
    days = window_days(windows, "baseline", "post").join(span, RC)
    days = days.withColumn("_live", F.when(live, F.col("date"))).drop("campaign_start", "campaign_end")
    sales = sales_detail.where(F.col("purchase_type") == "instore").join(days, "date")
    discounts = (
        product_daily.where(F.col("campaign_id").isNotNull())
        .select("date", "product_id", "campaign_id", "discount")
        .distinct()
        .select(F.col("date").alias("_live"), "product_id", F.col("discount").alias("_discount"))
    )
    d = F.coalesce(F.col("_discount"), F.lit(0.0))
    return (
        sales.join(discounts, ["_live", "product_id"], "left")
        .withColumn("age_group", age_band("age"))
        .groupBy(RC, "period", "product_id", *SEGMENT)
        .agg(
            F.sum("number_of_items").alias("number_of_items"),
            F.sum("total_price").alias("total_price"),
            F.sum("total_cost").alias("total_cost"),
            F.sum(F.col("total_price") * (1 - d)).alias("total_discount_price"),
            F.avg("retail_price").alias("retail_price"),
            F.avg("retail_cost").alias("retail_cost"),
            F.avg(F.col("retail_price") * (1 - d)).alias("retail_discount_price"),
        )
    )


def segment_features(sales_detail: DataFrame, product_daily: DataFrame, windows: DataFrame) -> DataFrame:
    """One feature row per (campaign, segment): offline cost, baseline, campaign and incremental revenue.

    A product's campaign-window cost is credited to every segment that bought
    it in the baseline; post sales count only where the same segment also
    bought in the baseline (segment keys compared with plain equality).
    Products nobody bought in the baseline form the all-null segment. Costs
    default to 0; revenues stay null when missing.
    """
    pc = product_campaign_cost(product_daily, windows, "campaign")
    # Segment sales feed both the baseline and the post side: checkpoint them once.
    sps = materialize(segment_period_sales(sales_detail, product_daily, windows))
    base = sps.where(F.col("period") == "baseline").select(
        RC, "product_id", *SEGMENT, F.col("total_price").alias("_b_rev")
    )
    post = sps.where(F.col("period") == "post").select(
        RC, "product_id", *[F.col(c).alias(f"_p_{c}") for c in SEGMENT],
        F.col("total_price").alias("_p_price"), F.col("total_discount_price").alias("_p_disc"),
    )
    with_base = pc.join(base, [RC, "product_id"], "left")
    cond = [with_base[RC] == post[RC], with_base["product_id"] == post["product_id"]]
    cond += [with_base[c] == post[f"_p_{c}"] for c in SEGMENT]
    rows = with_base.join(post, cond, "left")
    campaign_rev = F.when(with_base["campaign_id"].isNotNull(), F.col("_p_disc")).otherwise(F.col("_p_price"))
    per_row = rows.select(
        with_base[RC].alias(RC), *[with_base[c].alias(c) for c in SEGMENT], *OFFLINE_COSTS,
        F.col("_b_rev").alias("baseline_revenue"), campaign_rev.alias("campaign_revenue"),
        (campaign_rev - F.col("_b_rev")).alias("incremental_revenue"),
    )
    sums = per_row.groupBy(RC, *SEGMENT).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in OFFLINE_COSTS],
        F.sum("baseline_revenue").alias("baseline_revenue"),
        F.sum("campaign_revenue").alias("campaign_revenue"),
        F.sum("incremental_revenue").alias("incremental_revenue"),
    )
    total = sum((F.col(c) for c in OFFLINE_COSTS), F.lit(0.0))
    return sums.withColumn("total_campaign_cost", total).select(*FEATURE_COLUMNS)


def _stable(features: DataFrame) -> DataFrame:
    """Fix partitioning and row order, which k-means' random initialisation depends on."""
    keys = [RC, *SEGMENT]
    return features.repartition(TRAINING_PARTITIONS, *keys).sortWithinPartitions(*keys)


def segment_pipeline(k: int = K, seed: int = SEED, empty_columns: tuple[str, ...] = ()) -> Pipeline:
    """Encoding, mean imputation, scaling and k-means as one pipeline.

    ``empty_columns`` are numeric features with no value at all in the
    training rows; having no mean, they are filled with 0, which scaling
    turns into a constant 0 feature.
    """
    casts = ", ".join(
        f"CAST(coalesce({c}, 0) AS DOUBLE) AS _num_{c}" if c in empty_columns else f"CAST({c} AS DOUBLE) AS _num_{c}"
        for c in NUMERIC_FEATURES
    )
    nums = [f"_num_{c}" for c in NUMERIC_FEATURES]
    imputed = [f"_imp_{c}" for c in NUMERIC_FEATURES]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__"),
        StringIndexer(
            inputCols=CATEGORICAL_FEATURES, outputCols=[f"_idx_{c}" for c in CATEGORICAL_FEATURES],
            handleInvalid="keep", stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(
            inputCols=[f"_idx_{c}" for c in CATEGORICAL_FEATURES],
            outputCols=[f"_ohe_{c}" for c in CATEGORICAL_FEATURES], dropLast=False, handleInvalid="keep",
        ),
        Imputer(inputCols=nums, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="_numeric"),
        StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=[*[f"_ohe_{c}" for c in CATEGORICAL_FEATURES], "_scaled"], outputCol="_features"),
        KMeans(k=k, seed=seed, initMode="random", distanceMeasure="euclidean", featuresCol="_features",
               predictionCol="_cluster"),
    ])


def assign_clusters(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Feature rows with ``centroid_id`` = 1 + index of the nearest model centre; no vectors kept."""
    scored = model.transform(features.select(*FEATURE_COLUMNS))
    return scored.select(*FEATURE_COLUMNS, (F.col("_cluster") + 1).cast("long").alias("centroid_id"))


def save_fit(model: PipelineModel, model_path: str, campaign_id: int | None, spark: SparkSession) -> None:
    """Save a fit in a new folder under the model's name, then list it: a stop in between leaves the earlier fit in use."""
    folder = f"{model_path}/fits/{uuid.uuid4().hex}"
    model.write().save(folder)
    row = [(_dt.datetime.now(_dt.timezone.utc), folder, campaign_id)]
    spark.createDataFrame(row, "fitted_at timestamp, folder string, campaign_id long").write.mode("append").parquet(f"{model_path}/list")


def latest_fit(spark: SparkSession, model_path: str) -> Row:
    """``folder`` and training ``campaign_id`` of the latest fit saved under a name."""
    return spark.read.parquet(f"{model_path}/list").orderBy(F.desc("fitted_at"), "folder").select("folder", "campaign_id").first()


def train_segments(features: DataFrame, model_path: str, k: int = K, seed: int = SEED) -> tuple[PipelineModel, DataFrame]:
    """Fit the segment model on one campaign's features, save it under ``model_path``, return it and the labels."""
    stable = _stable(features.select(*FEATURE_COLUMNS)).persist()
    counts = [F.count(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(c) for c in NUMERIC_FEATURES]
    present = stable.agg(F.min(RC).alias(RC), *counts).first()
    empty = tuple(c for c in NUMERIC_FEATURES if present[c] == 0)
    model = segment_pipeline(k, seed, empty).fit(stable)
    save_fit(model, model_path, present[RC], features.sparkSession)
    labels = assign_clusters(model, materialize(stable))
    stable.unpersist()
    return model, labels


def score_segments(model_path: str, features: DataFrame) -> DataFrame:
    """Assign segments of any campaign to clusters with the latest model saved under a name."""
    return assign_clusters(PipelineModel.load(latest_fit(features.sparkSession, model_path).folder), features)


def shopper_audiences(shoppers: DataFrame, scored: DataFrame) -> DataFrame:
    """Every shopper with the cluster of their segment in one campaign; null if the campaign has no such segment.

    A null segment value matches null. There is one scored row per segment, so
    each shopper stays one row.
    """
    people = shoppers.select("customer_id", age_band("age").alias("age_group"), "is_vip_membership", "family_size", "occupation")
    segments = scored.select(*[F.col(c).alias(f"_{c}") for c in SEGMENT], "centroid_id")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SEGMENT]
    return people.join(segments, same, "left").select("customer_id", *SEGMENT, "centroid_id")
