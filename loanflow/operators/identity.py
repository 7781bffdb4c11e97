"""Customer identity resolution: application ids linked through shared e-mails.

Every id is linked to the smallest id filed under the same normalised e-mail; the
connected components of those links are the customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.columns import usable_email
from loanflow.operators.components import connected_components


def identity_edges(apps: DataFrame) -> DataFrame:
    """Distinct (application_id, email) links of rows that carry both."""
    email = usable_email("customer_email")
    return (apps.filter(F.col("application_id").isNotNull() & email.isNotNull())
            .select("application_id", email.alias("email")).distinct())


def resolve_customers(apps: DataFrame) -> DataFrame:
    """One row per distinct non-null application id: customer_key, component_size.

    ``customer_key`` is the smallest application id of the component (code
    point order); an id without a usable e-mail is its own customer.
    """
    edges = identity_edges(apps)
    first = edges.groupBy("email").agg(F.min("application_id").alias("first_id"))
    customers = connected_components(edges.join(first, "email").select("application_id", "first_id"))
    ids = apps.filter(F.col("application_id").isNotNull()).select("application_id").distinct()
    labels = (ids.join(customers.withColumnRenamed("node", "application_id"), "application_id", "left")
              .select("application_id", F.coalesce("component", "application_id").alias("customer_key")))
    sizes = labels.groupBy("customer_key").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "customer_key").select("application_id", "customer_key", "component_size")
