"""Test fitting and resampling a training data mix, using synthetic texts."""

import random
from collections import Counter

import pytest

from siltline.llm import joins, mixing, queries
from siltline.llm.domains import fit_domains, predict_domains
from siltline.llm.mixing import MixTargets, fit_mix
from tests.comparing import assert_rows, create_df, collect_rows
from tests.llm.helpers import random_text, with_conflicting_columns
from tests.plain import read_feed

DOCUMENTS = "doc_id bigint, text string, source string"
LABELS = "doc_id bigint, domain string"
TOPICS = {
    "law": "court judge appeal".split(),
    "food": "salt oven dough".split(),
    "sport": "goal coach match".split(),
}


def test_expected_tokens_meet_domain_and_source_targets(spark, jvm_only):
    rng = random.Random(4)
    domains = rng.choices(list(TOPICS), [6, 3, 1], k=1500)
    rows = [
        (
            n,
            f"{random_text(rng, rng.randint(5, 40))} {rng.choice(TOPICS[domain])}",
            rng.choice("hhhabcde"),
        )
        for n, domain in enumerate(domains)
    ]
    docs = create_df(spark, DOCUMENTS, rows)
    labels = create_df(spark, LABELS, list(enumerate(domains))[:700])
    weights = {"law": 0.2, "food": 0.5, "sport": 0.3}
    source_weights = dict.fromkeys("habcd", 0.2)
    mix = fit_mix(docs, labels, MixTargets(weights, source_weights))

    fitted = sorted(mix.documents.collect())
    held_out_correct = [
        max(row.posteriors, key=row.posteriors.get) == domains[row.doc_id]
        for row in fitted[700:]
    ]
    assert sum(held_out_correct) >= 0.98 * len(held_out_correct)
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in fitted)

    total_tokens = sum(len(text.split()) for _, text, _ in rows)
    expected = Counter()
    sampled = Counter()
    for row in fitted:
        expected.update(
            {
                name: posterior * row.rate * row.n_tokens
                for name, posterior in row.posteriors.items()
            }
        )
        expected[row.source] += row.rate * row.n_tokens
    for doc_id, text, source in collect_rows(mix.resample(docs)):
        sampled.update(dict.fromkeys([domains[doc_id], source], len(text.split())))
    for name, weight in (weights | source_weights | {"e": 0}).items():
        assert expected[name] / total_tokens == pytest.approx(weight, abs=0.005)
        assert sampled[name] / total_tokens == pytest.approx(weight, abs=0.03)
    assert dict(collect_rows(mix.groups, "name", "expected")) == pytest.approx(
        dict(expected)
    )


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch, always_probe):
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_NUMBERS", 0)


def test_meets_per_source_targets_with_thousands_of_sources(
    spark, jvm_only, either_join
):
    rows = [(n, "word " * (1 + n % 9), f"host{n}") for n in range(3000)]
    rows += [(n, "word", source) for n, source in enumerate(["hot", None] * 750, 3000)]
    mix = fit_mix(
        create_df(spark, DOCUMENTS, rows),
        create_df(spark, LABELS, []),
        MixTargets({"law": 1}),
    )

    available, expected = Counter(), Counter()
    for source, tokens, rate in collect_rows(
        mix.documents, "source", "n_tokens", "rate"
    ):
        available[source] += tokens
        expected[source] += tokens * rate
    scale = available.total() / sum(tokens**0.5 for tokens in available.values())
    assert len(expected) == mix.groups.count() == 3002
    assert dict(expected) == pytest.approx(
        {source: scale * tokens**0.5 for source, tokens in available.items()}
    )


def test_optimizer_reads_one_row_per_distinct_membership(spark, monkeypatch):
    lookup_row_counts = []

    def counting_lookup(rows, table, key, **options):
        lookup_row_counts.append(rows.count())
        return joins.sized_lookup(rows, table, key, **options)

    monkeypatch.setattr(mixing, "sized_lookup", counting_lookup)
    docs = create_df(
        spark,
        DOCUMENTS,
        [
            (n, "word " * (1 + n % 3), "large" if n % 4 else "small")
            for n in range(1200)
        ],
    )
    mix = fit_mix(
        docs,
        create_df(spark, LABELS, []),
        MixTargets({"law": 1}, {"large": 1, "small": 1}),
    )

    *step_row_counts, final_row_count = lookup_row_counts
    assert (set(step_row_counts), final_row_count) == ({2}, 1200)
    expected = {n: 2 / 3 if n % 4 else 2 for n in range(1200)}
    assert dict(collect_rows(mix.documents, "doc_id", "rate")) == pytest.approx(
        expected
    )


def test_classifier_keeps_all_marker_features_regardless_of_count_or_length(
    spark, either_join
):
    vocabularies = {"law": [f"law{n}" for n in range(17_000)], "food": ["dough" * 50]}
    domains = list(vocabularies) * 20
    rows = [
        (n, " ".join(vocabularies[domain]), "s") for n, domain in enumerate(domains)
    ]
    labels = create_df(spark, LABELS, enumerate(domains))
    classifier = fit_domains(
        create_df(spark, DOCUMENTS, rows), labels, list(vocabularies)
    )
    markers = {feature for (feature,) in collect_rows(classifier.markers, "feature")}
    assert markers >= {*vocabularies["law"], *vocabularies["food"]}
    (prediction,) = predict_domains(
        create_df(spark, DOCUMENTS, [(99, "a law9999 b", "s")]), classifier
    ).collect()
    assert prediction.posteriors[0] > 0.95


def test_unlabelled_edge_case_rows_are_mixed_by_source(spark):
    rows = [
        (None, "a " * 100_000, None),
        *[(1, "b " * 450_000, "big")] * 2,
        (2, None, "big"),
        (3, " ", "empty"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS, rows), "row rate copies text_hash domain"
    )
    labels = create_df(
        spark, LABELS, [(None, "law"), (1, None), (1, "unknown"), (99, "law")]
    )
    mix = fit_mix(docs, labels, MixTargets({"law": 1, "food": 3}, size=2.4))
    rates = [(row.doc_id, round(row.rate, 2)) for row in mix.documents.collect()]
    assert Counter(rates) == Counter([(None, 6), (1, 2), (2, 0), (3, 0)])
    assert_rows(
        mix.resample(docs),
        [(None, "extra")] * 6 + [(1, "extra")] * 4,
        "doc_id",
        "copies",
    )


@pytest.mark.parametrize(
    ("limits", "gap", "warnings"),
    [
        (
            {},
            0.42,
            [
                "stalled at step 2 with 42% of its tokens misplaced",
                "max_rate=8 keeps 1 of",
            ],
        ),
        (
            {"max_rate": 100, "max_steps": 0},
            0.98,
            ["reached max_steps=0 with 98% of its tokens misplaced"],
        ),
        ({"tolerance": 0.5}, 0.42, ["max_rate=8 keeps 1 of"]),
        ({"max_rate": 100}, 0, []),
    ],
)
def test_logs_warning_when_target_is_missed(spark, caplog, limits, gap, warnings):
    docs = create_df(
        spark, DOCUMENTS, [(1, "word " * 99, "large"), (2, "word", "small")]
    )
    mix = fit_mix(
        docs,
        create_df(spark, LABELS, []),
        MixTargets({"law": 1}, {"large": 1, "small": 1}, **limits),
    )
    messages = [
        record.getMessage()
        for record in caplog.records
        if record.name == mixing.__name__
    ]
    assert len(messages) == len(warnings)
    assert all(warning in message for warning, message in zip(warnings, messages))
    assert mix.gap == pytest.approx(gap)


def test_empty_input_returns_empty_mix(spark):
    docs = create_df(spark, DOCUMENTS, [])
    mix = fit_mix(docs, create_df(spark, LABELS, []), MixTargets({"law": 1}))
    assert (collect_rows(mix.groups), collect_rows(mix.resample(docs))) == ([], [])


@pytest.mark.parametrize("weights", [{}, {"law": 0}, {"law": 2, "food": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixTargets(weights)


def test_training_mix_filters_toxic_documents_and_keeps_clean_ones(spark, data_root):
    corpus = str(data_root / "sf0.1")
    rates = dict(
        collect_rows(queries.soft_membership_mix(spark, corpus), "doc_id", "rate")
    )
    labels = read_feed(corpus, "labels")
    toxic_rates = [
        rates[row["doc_id"]] for row in labels if row["toxic"] and row["quality"]
    ]
    clean_rates = [
        min(rates[row["doc_id"]], 1)
        for row in labels
        if row["quality"] and not row["toxic"]
    ]
    assert len(rates) == len(read_feed(corpus, "documents", ["doc_id"]))
    assert sum(toxic_rates) / len(toxic_rates) < 0.2
    assert sum(clean_rates) / len(clean_rates) > 0.95
