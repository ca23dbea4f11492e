"""The person graph: components of persons linked by member links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.components import DEFAULT_MAX_ROUNDS, connected_components


def member_components(vertices: DataFrame, links: DataFrame,
                      max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """(id, component) for every parsed person id and every id in the links."""
    return connected_components(links, vertices=vertices.select("id"), src="src_id", dst="dst_id",
                                max_rounds=max_rounds)


def component_attrs(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Each parsed person row with its component; ids only seen in links drop out."""
    return vertices.join(labels, "id").select("id", "component", "name", "age")


def component_members(attrs: DataFrame) -> DataFrame:
    """(component, members): the (name, age) of every person row of a component,
    sorted by name in code-point order, then age."""
    pairs = F.struct(F.col("name").alias("name"), F.col("age").alias("age"))
    return attrs.groupBy("component").agg(F.sort_array(F.collect_list(pairs)).alias("members"))


def members_as_json(members: DataFrame) -> DataFrame:
    """(uid, relation): the member list as compact JSON text."""
    return members.select(F.col("component").alias("uid"), F.to_json("members").alias("relation"))
