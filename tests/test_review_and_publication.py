"""Weakest links, public bodies and the change feed, on small graphs and tables made up here."""

import random

import pytest
from firmlink.operators.training import Model
from firmlink.plans import bodies
from firmlink.plans.model import linkage_input, scored_pairs
from firmlink.plans.resolution import model_clusters, resolve_records
from firmlink.plans.staging import stage_companies
from firmlink.settings import COMPARISONS


def parts_of(nodes, edges):
    """Smallest node of each node's part, by joining parts edge by edge."""
    part = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((part[a], part[b]))
        part = {node: low if of == high else of for node, of in part.items()}
    return part


def test_public_bodies_are_told_from_hosts(spark):
    rows = [(1, 1, "a", "www.rock.k12.nc.us", "", ""), (1, 2, "b", " Rock.K12.nc.us ", "", "x.gov"), (1, 3, "c", "k12.nc.us.", "", ""),
            (1, 4, "d", "x.com", "https://u@Host.GOV:80/k12", ""), (1, 5, "d", "", "", "a.gov"), (1, 6, "e", "state.gov", "", ""),
            (1, 7, "f", "x.com", "", ""), (1, 8, "g", "mygov.com", "", "ak12.us"), (9, 9, "a", "www.rock.k12.nc.us", "", "")]
    table = spark.createDataFrame(
        [(*row[:2], "N" + row[2], *row[2:], "") for row in rows],
        "cluster_id bigint, unique_id bigint, name string, name_cleaned string, domain string, url string, host string, linkedin_slug string")
    found = {row["unique_id"]: (row["kind"], row["body"]) for row in bodies.with_public_body(table).collect()}
    assert found == {1: ("school", "rock.k12.nc.us"), 2: ("school", "rock.k12.nc.us"), 3: ("school", "k12.nc.us"),
                     4: ("government", "d"), 5: ("government", "d"), 6: ("government", "e"), 7: (None, None), 8: (None, None),
                     9: ("school", "rock.k12.nc.us")}
    split = {row["cluster_id"]: (row["split_from"], row["kind"], row["possible_names"], row["count"])
             for row in bodies.split_by_body(table).collect()}
    assert split == {1: (1, "school", ["Na", "Nb"], 2), 3: (1, "school", ["Nc"], 1), 4: (1, "government", ["Nd"], 2),
                     6: (1, "government", ["Ne"], 1), 7: (1, None, ["Nf", "Ng"], 2), 9: (9, "school", ["Na"], 1)}
