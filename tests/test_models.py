"""Tests that evaluate models on held-out data and check that its labels do not leak into training."""

import random

import numpy as np
import pandas as pd
import pytest

from stakesignal.functions.text import MISSING_TOKENS
from stakesignal.plans.models import (
    classifier,
    next_sale,
    owner_type,
    prospect_link,
    segments,
    unusual_trades,
)
from stakesignal.plans.network.beneficial import beneficial_owner_scores
from stakesignal.schemas import (
    LINK_REVIEWS,
    OWNER_REVIEWS,
    OWNERS,
    PERCENTILES,
    PROSPECTS,
    RECORD_KEY,
)
from stakesignal.sources.store import Store
from stakesignal.sources.tables import read_table, read_tables
from tests.support import (
    run_sql_definition,
    make_df,
    header,
    line,
    owner,
    read_rows,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def _table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def _area_under_roc(labels: pd.Series, probabilities: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (probabilities.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def _flip_held_out_labels(reviews_df, label_col: str, holdout_condition: str):
    return reviews_df.selectExpr(
        f"* EXCEPT ({label_col})",
        f"{label_col} <> ({holdout_condition}) AS {label_col}",
    )


def test_name_model_outperforms_keyword_baseline_and_is_reusable(
    spark, data_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    predictions = (
        owner_type.owner_type_model(spark, data_dir, output_dir).toArrow().to_pandas()
    )
    reviews = _table(data_dir, "owner_reviews").dropna().query("rptownercik % 5 == 0")
    reviews = reviews[~reviews.rptownername.isin(MISSING_TOKENS)]
    holdout = reviews.assign(person_name=reviews.rptownername.str.title()).merge(
        predictions
    )
    error_rates = {
        method: ((holdout[f"{method}_type"] == "Entity") != holdout.is_entity).mean()
        for method in ("model", "rule")
    }
    assert len(holdout) >= 500 and error_rates["model"] <= 0.75 * error_rates["rule"]
    metrics = Store(spark, output_dir).read(classifier.QUALITY).first()
    assert tuple(metrics) == pytest.approx(
        (len(holdout), 1 - error_rates["model"], 1 - error_rates["rule"])
    )

    unseen_owners = [owner("A", "NEWCOMER ENDOWMENT"), owner("A", "Newcomer Jo")]
    inference_dir = write_tables(tmp_path / "later", reporting_owners=unseen_owners)
    types_df = owner_type.owner_type_model(
        spark, inference_dir, model_dir=output_dir
    ).select("person_name", "model_type")
    assert to_sorted_tuples(types_df) == [
        ("Newcomer Endowment", "Entity"),
        ("Newcomer Jo", "Individual"),
    ]

    flipped_df = _flip_held_out_labels(
        read_table(spark, data_dir, OWNER_REVIEWS), "is_entity", owner_type.IS_HELD_OUT
    )
    saved_model = classifier.load_model(spark, output_dir)
    refitted_model = owner_type.fit_name_model(owner_type.build_name_labels(flipped_df))
    assert refitted_model.coefficients.toArray() == pytest.approx(
        saved_model.coefficients.toArray(), abs=1e-6
    )


def test_link_model_ranks_held_out_pairs_and_scores_unknown_ids(
    spark, data_dir, tmp_path
):
    predictions = (
        prospect_link.prospect_link_model(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    reviews = _table(data_dir, "link_reviews")
    assert len(predictions) == len(reviews.drop_duplicates(prospect_link.PAIR_KEY))
    assert predictions.match_probability.between(0, 1).all()
    holdout = reviews.dropna().merge(predictions).query("held_out")
    auc = _area_under_roc(holdout.same_person, holdout.match_probability)
    assert len(holdout) >= 500 and auc >= 0.88
    assert Store(spark, str(tmp_path)).read(
        classifier.QUALITY
    ).first().area_under_roc == pytest.approx(auc, abs=1e-3)

    saved_model = classifier.load_model(spark, str(tmp_path))
    reviews_df, prospects_df, owners_df = read_tables(
        spark, data_dir, LINK_REVIEWS, PROSPECTS, OWNERS
    )
    unknown_ids_df = make_df(spark, [(1, 2)], "prospect_id long, rptownercik long")
    unknown_features_df = prospect_link.build_pair_features(
        unknown_ids_df, prospects_df, owners_df
    )
    assert (
        0
        < prospect_link.predict_match_probabilities(unknown_features_df, saved_model)
        .first()
        .match_probability
        < 1
    )

    # Synthetic owners with the same name. The one with the lowest ID has a different middle initial and city.
    same_name_dir = write_tables(
        tmp_path / "namesakes",
        prospects=[
            {
                "prospect_id": 1,
                "full_name": "John A. Smith",
                "home_city": "Albany",
                "home_state": "NY",
            }
        ],
        reporting_owners=[
            owner(
                "A",
                f"SMITH JOHN {initial}",
                rptownercik=cik,
                rptowner_city=city,
                rptowner_state="NY",
            )
            for cik, (initial, city) in enumerate(
                [("B", "BUFFALO"), ("C", "UTICA"), ("A", "ALBANY")]
            )
        ],
    )
    assert (
        prospect_link.rated_prospect_matches(spark, same_name_dir, str(tmp_path))
        .first()
        .rptownercik
        == 2
    )

    flipped_df = _flip_held_out_labels(
        reviews_df, "same_person", prospect_link.IS_HELD_OUT
    )
    refitted_model = prospect_link.fit_link_model(
        prospect_link.build_pair_features(reviews_df, prospects_df, owners_df),
        flipped_df,
    )
    assert refitted_model.coefficients.toArray() == pytest.approx(
        saved_model.coefficients.toArray(), abs=1e-6
    )


def test_true_name_matches_rank_above_false_positives(spark, data_dir):
    matches = (
        prospect_link.rated_prospect_matches(spark, data_dir).toArrow().to_pandas()
    )
    assert (
        matches.prospect_id.is_unique and matches.match_probability.between(0, 1).all()
    )
    holdout = (
        _table(data_dir, "link_reviews")
        .dropna()
        .query("prospect_id % 5 == 0")
        .merge(matches)
    )
    assert len(holdout) < len(matches)
    assert _area_under_roc(holdout.same_person, holdout.match_probability) >= 0.75


def test_sale_model_predicts_latest_quarter(spark, data_dir, tmp_path):
    predictions = (
        next_sale.next_quarter_sale_model(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    auc = _area_under_roc(predictions.sold, predictions.sale_probability)
    assert len(predictions) >= 1000 and auc >= 0.75
    assert Store(spark, str(tmp_path)).read(
        classifier.QUALITY
    ).first().area_under_roc == pytest.approx(auc, abs=1e-3)
    assert classifier.load_model(spark, str(tmp_path)).numFeatures == len(
        next_sale.FEATURES
    )


def test_target_quarter_sets_labels_without_leaking_into_predictions(
    spark, data_root, tmp_path
):
    sample_dir = str(data_root / "sf0.001")
    tables = {
        name: read_rows(sample_dir, name)
        for name in ("submissions", "reporting_owners", "nonderiv_trans")
    }
    target_quarter = max(row["archive_quarter"] for row in tables["submissions"])

    def build_facts(subdir: str, quarter_filter) -> pd.DataFrame:
        filtered_tables = {
            name: [row for row in rows if quarter_filter(row["archive_quarter"])]
            for name, rows in tables.items()
        }
        facts = run_sql_definition(
            "filing_facts", write_tables(tmp_path / subdir, **filtered_tables)
        ).to_pandas()
        return facts.dropna(subset=["rptownercik", "issuercik"]).set_index(
            ["rptownercik", "issuercik"]
        )

    historical_pairs = set(
        build_facts("history", lambda quarter: quarter < target_quarter).index
    )
    target_facts = build_facts("target", lambda quarter: quarter == target_quarter)
    pairs_with_sales = set(
        target_facts.query("transaction_type == 'Open Market Sale'").index
    )
    predictions = to_sorted_tuples(next_sale.next_quarter_sale_model(spark, sample_dir))
    assert {row[:2]: row[2] for row in predictions} == {
        pair: pair in pairs_with_sales for pair in historical_pairs
    }

    # Reassign every target-quarter row to one earlier filing and mark each of those transactions as a sale.
    earlier_accession = next(
        row for row in tables["submissions"] if row["archive_quarter"] < target_quarter
    )["accession_number"]
    for rows in tables.values():
        for row in rows:
            if row["archive_quarter"] == target_quarter:
                row.update(accession_number=earlier_accession, trans_code="S")
    new_predictions = to_sorted_tuples(
        next_sale.next_quarter_sale_model(
            spark, write_tables(tmp_path / "changed", **tables)
        )
    )
    assert [row[3] for row in new_predictions] == pytest.approx(
        [row[3] for row in predictions], abs=1e-9
    )


def test_segments_are_compact_and_numbered_by_size(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    feature_cols = list(PERCENTILES)
    assignments = (
        segments.record_segments(spark, data_dir, str(tmp_path)).toArrow().to_pandas()
    )
    records = assignments.merge(
        run_sql_definition("percentile_ranks", data_dir).to_pandas(),
        "outer",
        list(RECORD_KEY),
    )
    points = records[feature_cols].to_numpy()
    centroids = records.groupby("segment")[feature_cols].mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    assigned_distances = distances[np.arange(len(points)), records.segment - 1]
    assert records.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances**2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95

    sizes = records.groupby("segment").size()
    assert list(sizes.index) == [1, 2, 3, 4, 5, 6] and sizes.is_monotonic_decreasing
    profiles = np.array(
        to_sorted_tuples(Store(spark, str(tmp_path)).read(segments.SEGMENT_PROFILES))
    )
    assert profiles[:, 1:] == pytest.approx(np.column_stack([sizes, centroids]))


def test_few_distinct_points_yield_one_segment_each(spark):
    schema = ", ".join(
        [
            *(f"{name} string" for name in RECORD_KEY),
            *(f"{name} double" for name in PERCENTILES),
        ]
    )
    values = [10.0, 10.0, 10.0, 20.0, 20.0, 90.0]
    rows = [(str(i), "", "", "", *[value] * 5) for i, value in enumerate(values)]
    assignments_df, _ = segments.segment_records(make_df(spark, rows, schema))
    assert to_sorted_tuples(
        assignments_df.select("segment", "segment_size", "distance").distinct()
    ) == [(1, 3, 0), (2, 2, 0), (3, 1, 0)]


def test_injected_outlier_trades_rank_as_most_unusual(spark, tmp_path):
    rng = random.Random(2)
    typical_shares = {1: 100, 2: 1_000, 3: 100_000}
    trades = [
        (seller, shares * rng.uniform(0.7, 1.4), rng.uniform(19, 21))
        for seller, shares in list(typical_shares.items()) * 30
    ]
    # A misplaced decimal point with a typical total value, and a small trader's sale at a size typical of other owners.
    trades += [(2, 10, 2000), (1, 100_000, 20)]
    # A zero-value trade, and an otherwise typical trade with a negative share count.
    trades += [(1, 100, 0), (1, -100, 20)]
    sales = [
        line(
            f"A{trade_id}",
            trade_id,
            "S",
            str(shares),
            str(price),
            trans_date="06-JAN-2025",
        )
        for trade_id, (_, shares, price) in enumerate(trades)
    ]
    data_dir = write_tables(
        tmp_path,
        submissions=[
            header(f"A{trade_id}", issuercik=1) for trade_id in range(len(trades))
        ],
        reporting_owners=[
            owner(f"A{trade_id}", "JO", rptownercik=trade[0])
            for trade_id, trade in enumerate(trades)
        ],
        nonderiv_trans=[*sales, line("ORPHAN", 99, "S", "5", "5")],
    )
    ranked = sorted(unusual_trades.unusual_trade_model(spark, data_dir).collect())
    assert [row.list_position for row in ranked] == list(range(1, 95))
    assert {row.nonderiv_trans_sk: row.reason for row in ranked[:3]} == {
        90: "price unusual for the company",
        91: "size unusual for the owner",
        93: "negative value",
    }
    assert ranked[1].unusual_score > 3 * ranked[3].unusual_score
    assert (ranked[-1].nonderiv_trans_sk, ranked[-1].reason) == (
        99,
        "no peers to compare with",
    )


def test_entity_value_is_attributed_to_individuals_by_strongest_evidence(
    spark, tmp_path
):
    names = {1: "LEE JO", 2: "PARK SAM", 3: "DIAZ KIM", 4: "DIAZ ALEX", 5: "LEE RILEY"}
    names |= {
        11: "LEE CAPITAL LLC",
        12: "DIAZ FAMILY TRUST",
        13: "PARK HOLDINGS",
        14: "UNRELATED FUND",
    }
    zip_codes = {3: "10001", 12: "10001"}
    filings = [
        ([1, 2, 11], 100),
        ([11], 1000),
        ([12, 14], 600),
        ([13], 50),
        ([3], 1),
        ([4], 2),
        ([5], 3),
    ]
    data_dir = write_tables(
        tmp_path,
        submissions=[header(f"A{i}", issuercik=1) for i in range(len(filings))],
        reporting_owners=[
            owner(
                f"A{i}",
                names[cik],
                rptownercik=cik,
                rptowner_zipcode=zip_codes.get(cik),
            )
            for i, (owner_ciks, _) in enumerate(filings)
            for cik in owner_ciks * 2
        ],
        nonderiv_trans=[
            line(f"A{i}", i, "S", "1", str(value))
            for i, (_, value) in enumerate(filings)
        ],
    )
    people = sorted(beneficial_owner_scores(spark, data_dir).collect())
    assert [
        (row.person_name, row.direct_value, row.attributed_value) for row in people
    ] == [
        ("Lee Jo", 100, 500),
        ("Park Sam", 100, 550),
        ("Diaz Kim", 1, 300),
        ("Diaz Alex", 2, 0),
        ("Lee Riley", 3, 0),
    ]
    by_score = sorted(people, key=lambda row: -row.capacity_signal_score)
    assert [row.rptownercik for row in by_score] == [2, 1, 3, 5, 4]
