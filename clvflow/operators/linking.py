"""Groups of customers linked by a shared email address or phone number.

Every contact key links its customers to the smallest customer id that has it,
so a key shared by a third of all customers costs one link per customer, not a
quadratic pair list. Groups are the connected components of these links, found
in a number of passes that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvflow.functions.columns import DEFAULT_EMAIL
from clvflow.operators.components import components
from clvflow.operators.skew import lookup_join

# Leading and trailing Unicode whitespace (the characters Python's str.strip() removes).
EDGE_SPACE = r"\A[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+\z"

# Cleaned phones shorter than this are too generic to link accounts.
MIN_PHONE_DIGITS = 7


def contact_keys(dim: DataFrame, default_email: str = DEFAULT_EMAIL, min_phone: int = MIN_PHONE_DIGITS) -> DataFrame:
    """(customer_id, key) pairs: the normalized email and the cleaned phone, when usable."""
    email = F.lower(F.regexp_replace(F.col("email"), EDGE_SPACE, ""))
    email_key = F.when((email != "") & (email != F.lit(default_email)), F.concat(F.lit("e:"), email))
    phone = F.col("phone")
    phone_key = F.when(F.length(phone) >= min_phone, F.concat(F.lit("p:"), phone))
    return (
        dim.select("customer_id", F.explode(F.array(email_key, phone_key)).alias("key"))
        .filter(F.col("key").isNotNull())
        .distinct()
    )


def linked_customer_groups(dim: DataFrame) -> DataFrame:
    """Per non-NULL dimension customer: the smallest customer id of its group and the group size."""
    known = dim.filter(F.col("customer_id").isNotNull())
    keys = contact_keys(known).checkpoint()
    hubs = keys.groupBy("key").agg(F.min("customer_id").alias("_hub"))
    links = lookup_join(keys, hubs, "key", "inner").filter(F.col("customer_id") != F.col("_hub"))
    roots = components(links, "customer_id", "_hub").toDF("customer_id", "_root")
    customers = known.select("customer_id").distinct()
    labels = customers.join(roots, "customer_id", "left").select("customer_id", F.coalesce("_root", "customer_id").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return lookup_join(labels, sizes, "group_id", "inner").select("customer_id", "group_id", F.col("group_size").cast("bigint"))
