"""Shared pieces of the jobs: table access, the evaluation date and grant building."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accessweave.operators import grants as G
from accessweave.operators import policies as P
from accessweave.operators.graph import AccessGraph, build_access_graph
from accessweave.sources import schemas, snapshots
from accessweave.sources.tables import read_table
from accessweave.workspace import materialize, shuffled_if_large

# Evaluation date of the jobs when none is given: the last day of the
# reporting period the stored tables cover.
DEFAULT_AS_OF = dt.date(2026, 6, 30)


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


class Tables:
    """Lazy readers for the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)

    def contacts(self) -> DataFrame:
        return shuffled_if_large(self.read("contacts").select("contact_id", "contact_type", "display_name", "is_deleted"))

    def relationships(self) -> DataFrame:
        return self.read("relationships").select(*schemas.GRAPH_RELATIONSHIP_COLUMNS)

    def principals(self) -> DataFrame:
        return shuffled_if_large(self.read("principals").select("principal_id", "edit_all"))

    def requests(self) -> DataFrame:
        return self.read("access_requests")

    def writes(self) -> DataFrame:
        return self.read("relationship_writes")

    def type_policies(self) -> DataFrame:
        return P.pivot_policies(self.read("type_attributes"), self.read("policy_fields"))


def access_graph(
    contacts: DataFrame,
    relationships: DataFrame,
    as_of: dt.date,
    with_relationship_id: bool = False,
) -> AccessGraph:
    """The permission graph at ``as_of``; its edges are stored, so relationships are read only once."""
    store = lambda edges: materialize(edges, "edges")
    return build_access_graph(contacts, relationships, as_of, with_relationship_id=with_relationship_id, store=store)


def compute_grants(
    contacts: DataFrame,
    relationships: DataFrame,
    principals: DataFrame,
    as_of: dt.date,
    transitive: bool = False,
    max_rounds: int | None = None,
) -> DataFrame:
    """Grants of every principal that is not unrestricted, at ``as_of``."""
    graph = access_graph(contacts, relationships, as_of)
    seeds = G.eligible_principals(principals)
    if transitive:
        return G.transitive_grants(graph, seeds, max_rounds=max_rounds)
    return G.effective_grants(graph, seeds)


def grants_for(t: Tables, as_of: dt.date, transitive: bool = False, grants_at: str | None = None) -> DataFrame:
    """The latest grant snapshot stored at ``grants_at``; without one, the grants are computed.

    A stored snapshot keeps the date and inheritance it was built with.
    """
    if grants_at:
        return snapshots.load_grants(t.spark, grants_at)
    return compute_grants(t.contacts(), t.relationships(), t.principals(), as_of, transitive)


def rank_top(df: DataFrame, value: str, tie: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties to the smaller ``tie``, ranked 1..k.

    ``orderBy`` then ``limit`` plans a distributed top-k (each task keeps its
    own k best), so the final ranking window sees at most ``k`` rows.
    """
    order = [F.col(value).desc(), F.col(tie).asc()]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


