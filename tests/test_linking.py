"""Check fund overlap, families, similarity, name matching and look-through against brute-force results."""

import itertools
from datetime import date
from random import Random

import numpy as np
import pytest

from fundtrail.operators import identity, look_through, overlap, similarity
from fundtrail.operators.look_through import look_through_exposure
from tests.building import holdings
from tests.comparing import assert_rows_equal


def generate_random_portfolios(seed):
    """Generate portfolios from a few styles, including widely held bonds, near-duplicates and exact duplicates."""
    rng = Random(seed)
    styles = [rng.choices(range(40), weights=range(40, 0, -1), k=9) for _ in range(7)]
    portfolios = {}
    for n in range(45):
        bonds = rng.sample(rng.choice(styles), 7) + [rng.randrange(60)]
        portfolios[f"F{n:02}"] = {
            bond: rng.choice([2.5, 6.25, 12.5, 25.0]) for bond in bonds
        }
    return portfolios | {"X1": portfolios["F00"], "X2": portfolios["F00"]}


def portfolios_to_holdings_df(spark, portfolios):
    rows = [
        (code, f"T{bond}", "Bond", weight)
        for code, holdings in portfolios.items()
        for bond, weight in holdings.items()
    ]
    return holdings(spark, "etf_code ticker name weight_pct", rows)


def brute_force_overlaps(portfolios, threshold):
    for a, b in itertools.combinations(sorted(portfolios), 2):
        shared_weights = [
            min(portfolios[a][bond], portfolios[b][bond])
            for bond in portfolios[a].keys() & portfolios[b].keys()
        ]
        if sum(shared_weights) >= threshold:
            yield a, b, len(shared_weights), sum(shared_weights)


def test_pruning_preserves_all_overlapping_pairs(spark, tiny_limits):
    portfolios = generate_random_portfolios(1)
    assert_rows_equal(
        overlap.compute_fund_overlap(portfolios_to_holdings_df(spark, portfolios)),
        list(brute_force_overlaps(portfolios, 25)),
    )


def test_star_edges_produce_same_families_as_all_pairs(spark, tiny_limits):
    portfolios = generate_random_portfolios(2)
    families = {code: {code} for code in portfolios}
    for a, b, *_ in brute_force_overlaps(portfolios, 50):
        merged = families[a] | families[b]
        families.update(dict.fromkeys(merged, merged))
    expected = [(code, min(family), len(family)) for code, family in families.items()]
    assert_rows_equal(
        overlap.group_fund_families(portfolios_to_holdings_df(spark, portfolios)),
        expected,
    )


def make_funds_with_shared_benchmark(spark, num_funds, benchmark_weight):
    """Build holdings where every fund holds the same benchmark bond plus a bond shared with one other fund."""
    return spark.range(2 * num_funds).selectExpr(
        "id",
        "format_string('F%06d', id DIV 2) AS etf_code",
        "DATE '2025-09-01' AS date_of_pull",
        "if(id % 2 = 0, 'BENCHMARK', string(id DIV 4)) AS ticker",
        "'Bond' AS name",
        f"double(if(id % 2 = 0, {benchmark_weight}, 10)) AS weight_pct",
    )


def test_overlap_avoids_join_explosion_on_bond_held_by_all_funds(spark):
    pairs_df = overlap.compute_fund_overlap(
        make_funds_with_shared_benchmark(spark, 60_000, benchmark_weight=20)
    )
    assert_rows_equal(
        pairs_df.groupBy("shared_bonds", "overlap_pct").count(), [(2, 30.0, 30_000)]
    )


def test_groups_large_family_without_generating_all_pairs(spark):
    families_df = overlap.group_fund_families(
        make_funds_with_shared_benchmark(spark, 60_000, benchmark_weight=60)
    )
    assert_rows_equal(
        families_df.groupBy("family", "family_size").count(),
        [("F000000", 60_000, 60_000)],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.3])
def test_finds_similar_funds_with_exact_jaccard_similarity(spark, threshold):
    portfolios = generate_random_portfolios(3)
    pairs = [
        (
            a,
            b,
            len(portfolios[a].keys() & portfolios[b].keys())
            / len(portfolios[a] | portfolios[b]),
        )
        for a, b in itertools.combinations(sorted(portfolios), 2)
    ]
    unidentified_df = holdings(
        spark,
        "etf_code ticker name",
        [("Y1", "-", "Cash"), ("Y2", "-", "Cash"), ("Y3", "T1", None)],
    )
    similar_df = similarity.find_similar_funds(
        portfolios_to_holdings_df(spark, portfolios).union(unidentified_df), threshold
    )
    assert_rows_equal(similar_df, [pair for pair in pairs if pair[2] >= threshold])


def test_name_matching_agrees_with_brute_force(spark, tiny_limits):
    rng = Random(4)
    names = {
        " ".join(rng.choices("ABCDEFGHIJKLMNOP", range(16, 0, -1), k=rng.randrange(9)))
        for _ in range(300)
    }
    tickers = {
        name: rng.choice([None, None, "-", f"T{rng.randrange(30)}"])
        for name in sorted(names)
    }
    candidates = [
        (ticker, name) for name, ticker in tickers.items() if ticker not in (None, "-")
    ]

    def jaccard(left, right):
        left = set(left.split())
        right = set(right.split())
        return len(left & right) / max(len(left | right), 1)

    def find_best_match(name):
        neg_similarity, *candidate = min(
            (-jaccard(name, candidate_name), ticker, candidate_name)
            for ticker, candidate_name in candidates
        )
        return (
            (*candidate, -neg_similarity)
            if -neg_similarity >= 0.5
            else (None, None, None)
        )

    rows = [
        (ticker, name, rng.choice(["Jan 05, 2030", "2030-01-05"]))
        for name, ticker in tickers.items()
    ]
    expected = [
        (name, date(2030, 1, 5), *find_best_match(name))
        for name in names
        if tickers[name] in (None, "-")
    ]
    assert_rows_equal(
        identity.match_unidentified_bonds(
            holdings(spark, "ticker name maturity", rows)
        ),
        expected,
    )


def make_location_holdings_df(spark, rows):
    return holdings(spark, "etf_code ticker location weight_pct", rows)


@pytest.mark.parametrize("may_square", [True, False])
def test_look_through_solves_linear_system(spark, monkeypatch, may_square):
    if not may_square:
        monkeypatch.setattr(look_through, "_SQUARING_ALLOWANCE", 0)
        monkeypatch.setattr(look_through, "_PRODUCTS_PER_LINK", 0)
    weights = np.random.default_rng(5).choice([0, 0, 0, 1.0, 30.0], size=(8, 11))
    weights[np.arange(8), 8 + np.arange(8) % 3] += 1
    targets = [(f"F{n}", "ignored") for n in range(8)] + [
        ("T", location) for location in ("North", "-", None)
    ]
    rows = [
        (f"F{n}", *targets[m], float(weights[n, m])) for n, m in zip(*weights.nonzero())
    ]
    shares = weights / weights.sum(axis=1, keepdims=True)
    solution = np.linalg.solve(np.eye(8) - shares[:, :8], shares[:, 8:])
    expected = [
        (f"F{n}", targets[8 + m][1], 100 * solution[n, m], 100 * shares[n, 8 + m])
        for n, m in np.argwhere(solution > 1e-12)
    ]
    assert_rows_equal(
        look_through_exposure(make_location_holdings_df(spark, rows)), expected
    )


def test_look_through_converges_on_nearly_closed_cycles_and_drops_unresolvable_weight(
    spark,
):
    rows = [
        ("TIGHT", "BACK", None, 99.9999),
        ("TIGHT", None, "North", 0.0001),
        ("BACK", "TIGHT", None, 5.0),
        ("CLOSED", "CLOSED", None, 1.0),
        ("SHORT", None, "South", -1.0),
        *[
            ("MIXED", ticker, "East", 1.0)
            for ticker in ("CLOSED", "SHORT", "BACK", None)
        ],
    ]
    expected = [
        ("TIGHT", "North", 100.0, 0.0001),
        ("BACK", "North", 100.0, 0.0),
        ("MIXED", "North", 25.0, 0.0),
        ("MIXED", "East", 25.0, 25.0),
    ]
    assert_rows_equal(
        look_through_exposure(make_location_holdings_df(spark, rows)), expected
    )


@pytest.mark.parametrize("leak", [99.5, 0.1])
def test_look_through_fallback_matches_matrix_squaring(spark, monkeypatch, leak):
    cycle_rows = [(f"F{n}", f"F{(n + 1) % 3}", None, 100 - leak) for n in range(3)]
    holdings_df = make_location_holdings_df(
        spark, cycle_rows + [(f"F{n}", None, f"L{n}", leak) for n in range(3)]
    )
    squaring_result = look_through_exposure(holdings_df).collect()
    monkeypatch.setattr(look_through, "_SQUARING_ALLOWANCE", 0)
    monkeypatch.setattr(look_through, "_PRODUCTS_PER_LINK", 0)
    assert_rows_equal(look_through_exposure(holdings_df), squaring_result)


def test_look_through_handles_hub_with_thousands_of_cross_holdings(spark):
    spokes = [f"F{n}" for n in range(2300)]
    rows = [
        row
        for s in spokes
        for row in (
            ("HUB", s, None, 1.0),
            (s, "HUB", None, 99.0),
            (s, None, "North", 1.0),
        )
    ]
    expected = [
        ("HUB", "North", 100.0, 0.0),
        *((spoke, "North", 100.0, 1.0) for spoke in spokes),
    ]
    assert_rows_equal(
        look_through_exposure(make_location_holdings_df(spark, rows)), expected
    )
