"""Carrying the acquirer's loyalty tiers and product categories over to the acquired company."""

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import ACQUIRED, ACQUIRER
from tillhouse.functions.measures import revenue
from tillhouse.functions.text import tokenize_words
from tillhouse.scratch import cut_lineage

LOYALTY_TIERS = ("Bronze", "Silver", "Gold", "Platinum")


def propose_loyalty_tiers(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Predict each acquired customer's tier with a logistic regression trained on the acquirer's customer activity.

    The acquired company's own tiers are returned for comparison only.
    """
    activity = sales.groupBy("customer_id").agg(
        F.count_distinct("transaction_date").alias("days"),
        revenue().alias("spent"),
        F.datediff(F.max("transaction_date"), F.min("transaction_date")).alias("span"),
    )
    features = {
        **{
            f"log_{name}": F.log1p(F.greatest(name, F.lit(0)))
            for name in ("days", "spent", "span")
        },
        "signup_known": F.col("signup_date").isNotNull().cast("double"),
        "signup_day": F.coalesce(F.unix_date("signup_date"), F.lit(0)),
    }
    customer_features = cut_lineage(
        customers.join(activity, "customer_id", "left")
        .withColumns(features)
        .select("customer_id", "source_system", "loyalty_segment", *features)
    )
    company = F.col("source_system")
    predictions = _classify(
        customer_features.filter(
            (company == ACQUIRER.name) & F.col("loyalty_segment").isin(*LOYALTY_TIERS)
        ),
        customer_features.filter(company == ACQUIRED.name),
        "loyalty_segment",
        Pipeline(
            stages=[
                VectorAssembler(inputCols=list(features), outputCol="features"),
                LogisticRegression(family="multinomial", regParam=0.001, tol=1e-4),
            ]
        ),
    )
    return predictions.selectExpr(
        "customer_id",
        "loyalty_segment AS current_segment",
        "predicted AS predicted_segment",
    )


def propose_categories(products: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Predict a category for each acquired product and each named product rejected from the product dimension.

    A Naive Bayes model is trained on the words in the acquirer's product names. Feature hashing uses every word
    while keeping the model size independent of the vocabulary size.
    """
    rejected = (
        raw_products.filter("product_id IS NOT NULL AND product_name IS NOT NULL")
        .groupBy("product_id")
        .agg(F.min("product_name").alias("product_name"))
        .join(products, "product_id", "anti")
    )
    accepted = products.select(
        "product_id", "product_name", "category", "source_system"
    )
    name_words = tokenize_words(F.col("product_name"))
    tokenized = cut_lineage(
        accepted.unionByName(rejected, allowMissingColumns=True).withColumn(
            "words", name_words
        )
    )
    company = F.col("source_system")
    predictions = _classify(
        tokenized.filter(company == ACQUIRER.name),
        tokenized.filter((company == ACQUIRED.name) | company.isNull()),
        "category",
        Pipeline(
            stages=[
                HashingTF(inputCol="words", outputCol="features", binary=True),
                NaiveBayes(smoothing=0.01),
            ]
        ),
    )
    return predictions.selectExpr(
        "product_id",
        "product_name",
        "category AS current_category",
        "predicted AS predicted_category",
    )


def _classify(
    train_df: DataFrame, inference_df: DataFrame, label_col: str, estimator: Estimator
) -> DataFrame:
    """Fit on the string column ``label_col`` and add ``predicted`` to ``inference_df`` (null without training rows)."""
    if train_df.isEmpty():
        return inference_df.withColumn("predicted", F.lit(None).cast("string"))
    indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(train_df)
    scored_df = estimator.fit(indexer.transform(train_df)).transform(inference_df)
    return IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    ).transform(scored_df)
