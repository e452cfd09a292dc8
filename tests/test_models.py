"""Models and fuzzy matching, tested against brute force, round trips and
held-out data."""

import numpy as np
from pyspark.sql import functions as F

from starforge.jobs import reports as J
from starforge.plans import matching
from starforge.plans.warehouse import Warehouse
from tests.conftest import AS_OF, sf_dir

SOURCE = sf_dir("0.01")


def test_segments_are_nearest_centroid_clusters(spark):
    seg = J.customer_segments_kmeans(spark, SOURCE).toPandas()
    x = np.stack(seg["scaled_features"].to_numpy())
    labels = seg["segment"].to_numpy()
    centers = np.stack([x[labels == k].mean(axis=0) for k in sorted(set(labels))])
    nearest = np.argmin(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() >= 0.99
    within = sum(((x[labels == k] - centers[k]) ** 2).sum() for k in range(len(centers)))
    total = ((x - x.mean(axis=0)) ** 2).sum()
    assert within < 0.6 * total
    means = seg.groupby("segment")["monetary"].mean().to_numpy()
    assert list(means) == sorted(means)


def test_matching_recovers_corrupted_numbers(spark):
    wh = Warehouse(spark, SOURCE, AS_OF)
    cust = wh.customers.where(F.col("cst_key").rlike("^CX[0-9]+$")).limit(300)
    # made-up malformed ERP numbers built from real CRM numbers
    corrupted = cust.select(
        F.col("cst_id").alias("_truth"),
        F.when(F.col("cst_id") % 4 == 0, F.concat(F.lit("NASNAS"), "cst_key"))
         .when(F.col("cst_id") % 4 == 1, F.concat(F.lit(" "), F.lower("cst_key")))
         .when(F.col("cst_id") % 4 == 2, F.regexp_replace("cst_key", "^CX", "CX."))
         .otherwise(F.concat(F.lit("nas"), F.regexp_replace("cst_key", "^CX", "CX_"))).alias("cid"),
        F.col("cst_gndr").alias("gen"))
    got = matching.match_records(corrupted, cust, "test", erp_gender="gen")
    truth = corrupted.select(F.col("cid").alias("erp_cid"), "_truth")
    checked = got.join(truth, "erp_cid")
    assert checked.count() == 300
    assert checked.where(~F.col("matched") | (F.col("cst_id") != F.col("_truth"))).count() == 0


def test_matching_skips_records_the_rules_already_match(spark):
    wh = Warehouse(spark, SOURCE, AS_OF)
    out = J.customer_identity_matching(spark, SOURCE)
    demo_keys = {r.erp_cid for r in out.where(F.col("source_table") == "erp_cust_az12").collect()}
    matched = matching.unmatched(wh.demographics, wh.customers)
    assert demo_keys == {r.cid for r in matched.select("cid").distinct().collect()}
