"""GSTIN validation and supplier entity resolution."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, length, lit, posexplode

from tieout.functions.gstin import extract_pan, validate_gstin
from tieout.functions.text import normalize_identifier
from tieout.operators.graphs import connected_components
from tieout.operators.groups import salted_lookup
from tieout.operators.joins import lookup, union_all
from tieout.scratch import materialize

# Shorter values, such as 'URP' (unregistered person), are placeholders rather than real IDs.
_MIN_ID_LENGTH = 10


def validate_gstins(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and validation ``verdict`` per ledger, business and GSTIN."""
    gstin_rows = union_all(
        df.where("gstin is not null").select(
            lit(name).alias("ledger"), "business_id", "gstin"
        )
        for name, df in ledgers.items()
    )
    gstin_counts = gstin_rows.groupBy(*gstin_rows.columns).agg(
        count("*").alias("row_count")
    )
    return gstin_counts.withColumn("verdict", validate_gstin("gstin"))


def build_identity_clusters(register: DataFrame, portal: DataFrame) -> DataFrame:
    """Cluster GSTINs that are transitively connected by a shared PAN or normalized name.

    ``cluster_gstin`` is the smallest GSTIN in the cluster. GSTINs that share a match key are linked
    to the smallest of them rather than pairwise, so a very common name adds one edge per GSTIN.
    """
    gstin_names = union_all(
        [
            register.selectExpr("gstin", "particulars as name"),
            portal.selectExpr("gstin", "trade_name as name"),
        ]
    ).distinct()
    key_array = array(
        extract_pan(normalize_identifier("gstin")), normalize_identifier("name")
    )
    match_keys = gstin_names.select(
        "gstin", posexplode(key_array).alias("kind", "trait")
    ).distinct()
    match_keys = materialize(match_keys).where(
        length(normalize_identifier("gstin")) >= _MIN_ID_LENGTH
    )
    non_null_keys = match_keys.where("trait is not null")
    min_gstins = non_null_keys.groupBy("kind", "trait").agg(
        F.min("gstin").alias("leader")
    )
    edges = salted_lookup(non_null_keys, min_gstins, ["kind", "trait"], "gstin")
    components = connected_components(edges.selectExpr("gstin as a", "leader as b"))
    members = (
        match_keys.select("gstin")
        .distinct()
        .join(components.withColumnRenamed("node", "gstin"), "gstin", "left")
        .selectExpr("gstin", "coalesce(root, gstin) as cluster_gstin")
    )
    cluster_sizes = members.groupBy("cluster_gstin").agg(
        count("*").alias("cluster_size")
    )
    return lookup(members, cluster_sizes, ["cluster_gstin"])
