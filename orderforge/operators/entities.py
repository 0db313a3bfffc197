"""Supplier entity resolution: link supplier tuples that are one real supplier.

Two tuples are linked when they share a normalised name, a normalised e-mail
or a phone number; clusters are the connected components of those links.
Each tuple is linked to the smallest one that has the same key, never to all of them,
so a key shared by very many tuples makes no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderforge.functions.cleaning import clean_phone
from orderforge.operators.components import connected_components

# Phone pieces shorter than this are too short to identify a supplier.
MIN_PHONE_LENGTH = 7


def supplier_keys(suppliers: DataFrame, min_phone_length: int = MIN_PHONE_LENGTH) -> DataFrame:
    """Distinct (supplier_id, key) links: normalised name, normalised e-mail, phone pieces."""
    name = F.lower(F.regexp_replace(F.trim(F.col("supplier_name")), " +", " "))
    email = F.lower(F.trim(F.col("email")))
    by_name = suppliers.select("supplier_id", F.concat(F.lit("n:"), name).alias("key")).where(name != "")
    by_email = suppliers.select("supplier_id", F.concat(F.lit("e:"), email).alias("key")).where(email != "")
    phones = suppliers.select("supplier_id", F.explode(F.split(F.col("contact_number"), ",")).alias("p"))
    by_phone = phones.where(F.length("p") >= min_phone_length).select(
        "supplier_id", F.concat(F.lit("p:"), F.col("p")).alias("key")
    )
    return by_name.unionByName(by_email).unionByName(by_phone).distinct()


def supplier_entity_clusters(suppliers: DataFrame, min_phone_length: int = MIN_PHONE_LENGTH) -> DataFrame:
    """Per supplier tuple: the cluster it belongs to (smallest member id) and the cluster size."""
    keys = supplier_keys(suppliers, min_phone_length)
    links = keys.join(keys.groupBy("key").agg(F.min("supplier_id").alias("first_id")), "key").select("supplier_id", "first_id")
    found = connected_components(links).withColumnsRenamed({"id": "supplier_id", "component": "found"})
    labels = (
        suppliers.select("supplier_id")
        .distinct()
        .join(found, "supplier_id", "left")
        .select("supplier_id", F.coalesce("found", "supplier_id").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "supplier_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint").alias("cluster_size")
    )


MASTER_FIELDS = ["supplier_name", "contact_name", "address", "contact_number", "email"]


def supplier_master(staging: DataFrame, suppliers: DataFrame, clusters: DataFrame) -> DataFrame:
    """One master record per cluster of supplier tuples.

    Each field is the non-empty value on most extract rows of the cluster, the smallest of equally
    frequent ones, chosen without regard to the other fields. Rows are counted per tuple and then per
    value before they meet in a cluster, so a supplier on very many rows stays small.
    """
    used = staging.select(
        "supplier_name",
        F.col("supp_contact_name").alias("contact_name"),
        F.col("supp_address").alias("address"),
        clean_phone(F.col("supp_contact_number")).alias("contact_number"),
        F.col("supp_email").alias("email"),
    ).groupBy(*MASTER_FIELDS).agg(F.count(F.lit(1)).alias("rows"))
    same = [F.col(f"u.{c}").eqNullSafe(F.col(f"s.{c}")) for c in MASTER_FIELDS]
    members = used.alias("u").join(suppliers.alias("s"), same).select("s.supplier_id", "u.*").join(clusters, "supplier_id")
    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in MASTER_FIELDS]))
    values = (
        members.select("cluster_id", "rows", fields.alias("f"))
        .groupBy("cluster_id", "f.field", "f.value")
        .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("tuples"))
    )

    def most_frequent(field: str) -> Column:
        usable = (F.col("field") == field) & (F.col("value") != "")
        return F.min(F.when(usable, F.struct(-F.col("rows"), "value")))["value"].alias(field)

    once = F.col("field") == MASTER_FIELDS[0]
    return values.groupBy("cluster_id").agg(
        *[most_frequent(c) for c in MASTER_FIELDS],
        F.sum(F.when(once, F.col("tuples"))).alias("tuples"),
        F.sum(F.when(once, F.col("rows"))).alias("staging_rows"),
    )
