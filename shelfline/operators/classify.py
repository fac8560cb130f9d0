"""Suggest a category from product text with Spark ML logistic regression.

Features are built with Spark SQL expressions: the words of the name, plus
its last word and last two words (where product names carry their type,
such as "Body Lotion" or "Eau de Parfum"), plus the brand as one token.
They are hashed into a fixed-width term vector and fed to multinomial
logistic regression, trained with distributed L-BFGS; the model's size
depends on the hash width and the number of labels, not on the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_FEATURES = 1 << 14


def product_tokens(name: Column, brand: Column) -> Column:
    """Token features of a product: name words, its last word and last two words, and the brand."""
    text = F.lower(F.regexp_replace(F.coalesce(name, F.lit("")), r"[^\p{L}\p{N}]+", " "))
    words = F.filter(F.split(text, " "), lambda w: w != "")
    n = F.size(words)
    last = F.coalesce(F.try_element_at(words, F.lit(-1)), F.lit(""))
    last_two = F.concat_ws(" ", F.slice(words, F.greatest(n - 1, F.lit(1)), 2))
    b = F.lower(F.btrim(F.coalesce(brand, F.lit(""))))
    return F.concat(words, F.array(F.concat(F.lit("l1_"), last), F.concat(F.lit("l2_"), last_two),
                                   F.concat(F.lit("b_"), b)))


def train_category_model(labeled: DataFrame, tokens: str = "tokens", label: str = "category"):
    """Fit label indexing, hashing and logistic regression on (tokens, label) rows."""
    stages = [
        StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol=tokens, outputCol="_tf", numFeatures=HASH_FEATURES),
        LogisticRegression(featuresCol="_tf", labelCol="_label", predictionCol="_pred",
                           family="multinomial", maxIter=30, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(labeled)
    return model, model.stages[0].labels


def predict_category(model, labels, rows: DataFrame, out: str = "predicted_category") -> DataFrame:
    """Rows with the predicted label text in ``out``."""
    keep = rows.columns
    scored = model.stages[2].transform(model.stages[1].transform(rows))
    back = IndexToString(inputCol="_pred", outputCol=out, labels=labels)
    return back.transform(scored).select(*keep, out)
