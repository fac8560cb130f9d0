from pyspark.sql import functions as F

from shelfline import jobs


def test_held_out_accuracy_and_fill_rows(spark, sf001):
    pred = jobs.category_classifier(spark, sf001)
    labels = jobs.latest_product_state(spark, sf001).select("id", "category")
    held = pred.where("held_out").join(labels, "id")
    acc = held.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()[0]
    assert acc >= 0.7
    label_values = {r[0] for r in labels.where("category is not null").select("category").distinct().collect()}
    assert {r[0] for r in pred.select("predicted_category").distinct().collect()} <= label_values
    assert pred.where("held_out").count() == labels.where("category is not null and id % 10 = 0").count()
    assert pred.groupBy("id").count().where("count > 1").count() == 0
