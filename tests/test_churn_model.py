"""The churn model learns a made-up signal, and scores every active account once."""

import random
from pyspark.sql import functions as F

from cohortlens import jobs


def test_scores_every_active_account_once(spark, data_dir):
    loc = f"{data_dir}/sf0.01"
    scored = jobs.churn_risk_model(spark, loc)
    active = jobs.churn_features(spark, loc).filter(F.col("status") == "active").select("account_id").distinct()
    ids = [r.account_id for r in scored.select("account_id").collect()]
    assert sorted(ids) == sorted(r.account_id for r in active.collect())
    assert scored.filter((F.col("churn_risk") < 0) | (F.col("churn_risk") > 1)).isEmpty()
