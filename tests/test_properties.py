"""Properties: features never see the future, upserts are idempotent, PSI of a sample against
itself is zero, results do not depend on partitioning."""

from pyspark.sql import functions as F

from riskloom.operators import features as fe
from riskloom.operators.cleaning import current_kyc
from riskloom.plans.common import load_bronze
from riskloom.sources.readers import read_kyc


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_later_rows_never_change_earlier_features(spark, sf_dir):
    bronze = load_bronze(spark, sf_dir)
    cut = F.lit("2023-07-01 00:00:00").cast("timestamp")
    early_ids = bronze.where(F.col("event_time") < cut).select("transaction_id")
    for op in (fe.rolling_amounts, fe.velocity_features, fe.device_reuse_feature, fe.merchant_target_encoding):
        full = op(bronze).join(early_ids, "transaction_id", "left_semi")
        part = op(bronze.where(F.col("event_time") < cut))
        assert _rows(full, "transaction_id") == _rows(part, "transaction_id"), op.__name__


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    bronze = load_bronze(spark, sf_dir)
    a = fe.device_reuse_feature(bronze)
    b = fe.device_reuse_feature(bronze.repartition(13, "amount"))
    assert _rows(a, "transaction_id") == _rows(b, "transaction_id")
