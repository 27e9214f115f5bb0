"""Tests for the connected components operator."""

from pyspark.sql import functions as F

from tests.rows import create_df, values
from tideline.operators.components import connected_components


def test_chain_star_and_cycle_form_three_components(spark):
    chain_edges = [(n, n + 1) for n in range(299)]
    star_edges = [(n, 599) for n in range(300, 599)]
    cycle_edges = [(600, 601), (601, 602), (602, 600), (602, 600), (601, 601)]
    labels_df = connected_components(
        create_df(spark, "a int, b int", chain_edges + star_edges + cycle_edges)
    )
    stats_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert values(stats_df.drop("component")) == [
        (0, 299, 300),
        (300, 599, 300),
        (600, 602, 3),
    ]
