from pyspark.sql import functions as F

from relaydesk.plans import sentiment as S


def test_scores_and_ties(spark):
    texts = ["", "profit", "loss scandal", "profit growth surge loss", "profit growth surge success loss",
             "gain failure", "new new new"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = {r.text: r for r in S.classify(df).collect()}
    for r in rows.values():
        assert abs(r.positive + r.negative + r.neutral + r.mixed - 1.0) < 1e-9
        top = max(r.positive, r.negative, r.neutral, r.mixed)
        assert getattr(r, r.sentiment.lower()) == top
    assert rows[""].sentiment == "NEUTRAL" and rows["profit"].sentiment == "POSITIVE"
    assert rows["loss scandal"].sentiment == "NEGATIVE"
    # p = 3, n = 1: positive and mixed weights are both 2, and ties go to mixed.
    assert rows["profit growth surge loss"].sentiment == "MIXED"
    # p = 4, n = 1: positive 3 beats mixed 2.
    assert rows["profit growth surge success loss"].sentiment == "POSITIVE"
    # gain brings ai, failure brings ai: p = 2, n = 1 gives positive 1 and mixed 2.
    assert rows["gain failure"].sentiment == "MIXED"


def test_file_results_one_per_key(spark, sf001):
    out = S.file_sentiment(spark, sf001)
    assert out.count() == out.select("result_key").distinct().count()
    ok = out.where(F.col("error").isNull())
    sums = ok.select((F.col("scores.Positive") + F.col("scores.Negative") + F.col("scores.Neutral") +
                      F.col("scores.Mixed")).alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-6 for r in sums)
    assert out.where(F.col("error").isNotNull() & F.col("sentiment").isNotNull()).count() == 0
