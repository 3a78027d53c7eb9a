"""Estimate how a late first order affects repeat purchase odds, controlling for city and segment.

The model is a logistic regression with a ridge penalty of half the sum of squared coefficients,
excluding the intercept. All terms are binary, so customers with identical terms are aggregated into
one weighted cell and the source data is read once, regardless of the number of iterations.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from lanewise.functions.definitions import DELAYED, REPEAT_WINDOW_DAYS, fill_unknown
from lanewise.functions.literals import create_small_df
from lanewise.operators.first_orders import (
    DELAY_STATUS_COLUMN,
    first_and_next_orders,
    repeats_within,
)
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.scratch import cut_lineage

CONTROLS = ("city", "segment")

_INTERCEPT = "intercept"
_DELAYED = "delayed"
_RESULT_SCHEMA = "term string, customers long, odds_ratio double"


def _with_terms(cells: DataFrame) -> DataFrame:
    """Add a ``terms`` array with the names of each cell's active indicator variables.

    Each control's most frequent value is the reference category and has no term.
    """

    def encode_control(name: str) -> Column:
        sizes = cells.groupBy(name).agg((-F.sum("customers")).alias("negated_size"))
        reference_category = sizes.agg(
            F.min(struct("negated_size", name))[name]
        ).scalar()
        return when(col(name) != reference_category, concat(lit(f"{name}="), name))

    delayed = when(col(DELAY_STATUS_COLUMN) == DELAYED, _DELAYED)
    terms = array(
        lit(_INTERCEPT), delayed, *[encode_control(name) for name in CONTROLS]
    )
    return cells.withColumn("terms", terms).withColumn("terms", array_compact("terms"))


def _fit(cells: DataFrame, terms: list[str], num_customers: int) -> np.ndarray:
    encoder = CountVectorizerModel.from_vocabulary(terms[1:], "terms", "features")
    label_counts = array(col("customers") - col("repeated"), col("repeated"))
    training = encoder.transform(cells).select(
        "features", posexplode(label_counts).alias("label", "n")
    )
    # MLlib minimises the mean loss, so the penalty is scaled down by the number of customers.
    regression = LogisticRegression(
        weightCol="n",
        regParam=1 / num_customers,
        standardization=False,
        maxIter=1000,
        tol=1e-15,
    )
    model = regression.fit(training.filter(col("n") > 0))
    return np.append(model.intercept, model.coefficients.toArray())


def repeat_odds_ratios(
    orders: DataFrame,
    shipments: DataFrame,
    customers: DataFrame,
    days: int = REPEAT_WINDOW_DAYS,
) -> DataFrame:
    """Return each term's odds ratio and customer count, or no rows if either class is absent."""
    cells = (
        first_and_next_orders(orders, shipments)
        .join(customers, "customer_id")
        .groupBy(
            DELAY_STATUS_COLUMN, *[fill_unknown(name).alias(name) for name in CONTROLS]
        )
        .agg(
            count("*").alias("customers"),
            count_if(repeats_within(days)).alias("repeated"),
        )
    )
    cells = cut_lineage(_with_terms(cut_lineage(cells)))
    per_term = cells.select(explode("terms").alias("term"), "customers", "repeated")
    totals = {
        term: (size, repeat_count)
        for term, size, repeat_count in per_term.groupBy("term").sum().collect()
    }
    num_customers, num_repeat_customers = totals.get(_INTERCEPT, (0, 0))
    if not 0 < num_repeat_customers < num_customers:
        return create_small_df(orders.sparkSession, [], _RESULT_SCHEMA)

    totals.setdefault(_DELAYED, (0, 0))
    terms = [_INTERCEPT, *sorted(totals.keys() - {_INTERCEPT})]
    coefficients = _fit(cells, terms, num_customers)
    rows = zip(
        terms, [totals[term][0] for term in terms], np.exp(coefficients).tolist()
    )
    return create_small_df(orders.sparkSession, rows, _RESULT_SCHEMA)


def repeat_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 90-day repeat purchase odds ratios for a late first order, each city and segment."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return repeat_odds_ratios(tables.orders, tables.shipments, tables.customers)
