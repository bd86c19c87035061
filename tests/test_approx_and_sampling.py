"""Approximate, sampled and explanatory jobs, checked against exact results."""

from collections import defaultdict

from pyspark.sql import functions as F

from accessweave.operators import enforce as E
from accessweave.plans import grant_jobs, request_jobs
from accessweave.plans.common import Tables


def test_approx_contact_exposure_within_tolerance(spark, small_tables):
    exact = {(r[0], r[1]): r[2] for r in grant_jobs.contact_exposure(spark, small_tables).collect()}
    approx = {(r[0], r[1]): r[2] for r in grant_jobs.approx_contact_exposure(spark, small_tables).collect()}
    assert exact.keys() == approx.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_approx_daily_requesters_within_two_percent(spark, small_tables):
    requests = Tables(spark, small_tables).requests().filter(
        F.col("principal_id").isNotNull() & (F.col("principal_id") != 0)
    )
    exact = {
        r[0]: r[1]
        for r in requests.groupBy(F.to_date("ts").alias("day")).agg(F.count_distinct("principal_id")).collect()
    }
    approx = {r[0]: r[1] for r in request_jobs.approx_daily_requesters(spark, small_tables).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - n) <= 0.02 * n for d, n in exact.items())


def test_quantiles_rank_within_one_percent(spark, small_tables):
    counts = defaultdict(list)
    for r in grant_jobs.grant_counts(spark, small_tables).collect():
        counts[r["level"]].append(r["n_contacts"])
    for r in grant_jobs.approx_grant_size_quantiles(spark, small_tables).collect():
        values = sorted(counts[r["level"]])
        n = len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in values
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_sampled_review_is_real_bounded_and_repeatable(spark, small_tables):
    view = {
        (r[0], r[2])
        for r in grant_jobs._grants(Tables(spark, small_tables), grant_jobs.DEFAULT_AS_OF).collect()
        if r[1] == "VIEW"
    }
    sizes = defaultdict(int)
    for p, _ in view:
        sizes[p] += 1
    first = {tuple(r) for r in grant_jobs.sampled_access_review(spark, small_tables).collect()}
    again = {tuple(r) for r in grant_jobs.sampled_access_review(spark, small_tables).collect()}
    assert first == again and first <= view
    chosen = defaultdict(int)
    for p, _ in first:
        chosen[p] += 1
    assert chosen == {p: min(5, n) for p, n in sizes.items()}


def test_explanations_are_shortest_chains(spark, small_tables):
    explained = grant_jobs.grant_explanations(spark, small_tables)
    lengths = {(r[0], r[1], r[2]): r[3] for r in grant_jobs.grant_path_lengths(spark, small_tables).collect()}
    rels = {r["relationship_id"] for r in Tables(spark, small_tables).relationships().collect()}
    rows = explained.collect()
    assert {(r[0], r[1], r[2]) for r in rows} == set(lengths)
    for r in rows:
        assert len(r["relationship_ids"]) == r["hops"] == lengths[(r[0], r[1], r[2])]
        assert set(r["relationship_ids"]) <= rels


def test_request_dedup_keeps_one_row_per_id(spark, small_tables):
    requests = Tables(spark, small_tables).requests()
    assert E.first_deliveries(requests).count() == requests.select("request_id").distinct().count()
