"""Identity resolution: group the customer IDs that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.model import is_real
from salesmart.functions.expressions import aggregate
from salesmart.operators.components import connected_components
from salesmart.operators.skew import skew_join
from salesmart.quality.cleansing import read_clean
from salesmart.quality.feeds import CUSTOMERS
from salesmart.session import materialize
from salesmart.sources.staging import Staging


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group customer IDs that ever shared an email, or a name and postal code.

    IDs with the same match key are linked to the smallest of them rather than pairwise, so the
    number of edges grows linearly with the number of IDs that share the key.
    """
    customers_df = read_clean(Staging.in_folder(spark, data_dir), CUSTOMERS)
    contacts_df = customers_df.where(is_real("customer_id")).selectExpr(
        "customer_id",
        "if(contains(email, '@'), lower(email), NULL) AS email",
        "if('Unknown' IN (customer_name, postal_code), NULL, "
        "concat(length(postal_code), ':', postal_code, customer_name)) AS name_and_place",
    )
    contacts_df = materialize(contacts_df.distinct(), "contacts")
    match_keys_df = contacts_df.selectExpr(
        "customer_id AS a", "posexplode(array(email, name_and_place)) AS (kind, trait)"
    ).where("trait IS NOT NULL")
    shared_keys_df = aggregate(
        match_keys_df, ["kind", "trait"], b="min(a)", last="max(a)"
    ).where("b <> last")
    edges_df = skew_join(
        match_keys_df, shared_keys_df, ["kind", "trait"], "inner", spread_by=["a"]
    )
    components_df = connected_components(edges_df)
    nodes_df = contacts_df.selectExpr("customer_id AS node").distinct()
    return nodes_df.join(components_df, "node", "left").selectExpr(
        "node AS customer_id",
        "coalesce(component, node) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
