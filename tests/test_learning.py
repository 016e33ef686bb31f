"""Tests for the learned models, evaluated by their accuracy on held-out rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product
from random import Random
from string import punctuation

import pytest
from pyspark.sql import functions as F

from logkiln.jobs import learning
from logkiln.jobs.previews import pending_rows
from logkiln.jobs.workspace import load_bronze, load_silver
from logkiln.learning import prompts
from logkiln.learning.attribution import predict_levels
from logkiln.learning.classifier import PhraseClassifier
from logkiln.learning.clusters import LayoutClusters
from logkiln.learning.extractor import LearnedLayout
from logkiln.learning.forecast import forecast_volume
from logkiln.learning.statements import mine_statements
from logkiln.parsers.layouts import filter_unmatched
from logkiln.schemas import FIELDS, PARSED_FIELDS_SCHEMA, create_small_df
from logkiln.sources.datasets import read_dataset
from tests.helpers import (
    LARGE_SCALE_SETTINGS,
    time_at,
    create_bronze_df,
    bronze_row,
    collect_by_id,
    collect_sorted,
    settings,
    create_silver_df,
    silver_row,
    create_text_df,
)

EXAMPLE_SCHEMA = f"raw_text string, label {PARSED_FIELDS_SCHEMA.simpleString()}"

# Synthetic layouts that no built-in parser supports.
LAYOUTS = [
    "<{level}> {timestamp} {service}[42]: {message}",
    "{service};{timestamp};{level};'{message}'",
    "{timestamp} :: {level} :: {service} :: {message}",
]


@pytest.fixture(scope="module")
def large_sample(sample_data):
    return str(sample_data / "sf0.1")


def load_labels(spark, data_dir):
    return {
        row.log_id: row
        for row in read_dataset(spark, data_dir, "parse_labels").collect()
    }


def generate_examples(seed, count):
    rng = Random(seed)
    for i in range(count):
        label = {
            "timestamp": str(time_at(rng.randrange(10**6))),
            "level": rng.choice(["INFO", "WARN", "ERROR"]),
            "service": f"{rng.choice(['shop', 'mail', 'map'])}-{seed}x",
            "message": " ".join(
                rng.choices(
                    ["sent", "lost", "info", "parcel", "7"], k=rng.randint(3, 8)
                )
            ),
        }
        yield LAYOUTS[i % len(LAYOUTS)].format(
            **{**label, "level": label["level"].lower()}
        ), label


@pytest.mark.parametrize(
    ("job", "field", "least"),
    [(learning.learn_level, "level", 0.9), (learning.learn_service, "service", 0.6)],
)
def test_attribution_accuracy(spark, large_sample, job, field, least):
    labels = load_labels(spark, large_sample)
    rows = job(spark, large_sample).collect()
    assert len(rows) == filter_unmatched(load_bronze(spark, large_sample)).count()
    correct = [
        prediction == labels[id][field]
        for id, prediction, is_held_out in rows
        if is_held_out
    ]
    assert len(correct) > 300 and sum(correct) / len(correct) >= least


@pytest.mark.parametrize(
    ("job", "is_held_out"),
    [
        (
            learning.learn_level,
            lambda label: label.log_id % 5 == 0 and label.level is not None,
        ),
        (learning.learn_service, lambda label: label.service not in (None, "unknown")),
        (
            learning.learn_field_extractor,
            lambda label: label.log_id % 5 == 0 and label.timestamp is not None,
        ),
    ],
)
def test_identical_texts_get_identical_predictions(
    spark, awkward_data, job, is_held_out
):
    text_by_id = dict(
        collect_sorted(
            filter_unmatched(load_bronze(spark, awkward_data)), "id", "raw_text"
        )
    )
    labels = load_labels(spark, awkward_data)
    rows = collect_sorted(job(spark, awkward_data))
    assert [(row[0], row[-1]) for row in rows] == [
        (id, id in labels and is_held_out(labels[id])) for id in text_by_id
    ]
    assert len({(text_by_id[row[0]], row[1:-1]) for row in rows}) == len(
        set(text_by_id.values())
    )


def test_held_out_labels_do_not_leak_into_training(spark, awkward_data, tmp_path):
    bronze = load_bronze(spark, awkward_data)
    labels = read_dataset(spark, awkward_data, "parse_labels")
    corrupted_labels = labels.withColumn(
        "level", F.expr("if(log_id % 5 = 0, 'FORGED', level)")
    )
    predict_levels(bronze, labels, str(tmp_path / "true"))
    assert (
        predict_levels(bronze, corrupted_labels, str(tmp_path / "forged")).accuracy == 0
    )
    baseline_votes, corrupted_votes = (
        PhraseClassifier.load(spark, str(tmp_path / name)).votes
        for name in ("true", "forged")
    )
    assert collect_sorted(baseline_votes) == collect_sorted(corrupted_votes)


def test_unseen_and_blank_texts_fall_back_to_majority_class(spark):
    training_rows = [
        ("disk 1 is full", "ERROR"),
        ("disk 2 is full", "ERROR"),
        *[("disk is fine", "INFO")] * 3,
    ]
    examples = create_small_df(spark, training_rows, "text string, level string")
    records = create_text_df(spark, ["DISK 77 is full", "never seen", "", " \t"])
    trained, untrained = (
        PhraseClassifier.train(df, "text", "level")
        for df in (examples, examples.limit(0))
    )
    assert collect_by_id(trained.predict(records), "prediction") == [
        "ERROR",
        "INFO",
        "INFO",
        "INFO",
    ]
    assert collect_by_id(untrained.predict(records), "prediction") == [None] * 4


def test_extractor_accuracy(spark, large_sample):
    labels = load_labels(spark, large_sample)
    rows = (
        learning.learn_field_extractor(spark, large_sample)
        .join(load_bronze(spark, large_sample), "id")
        .collect()
    )
    for field in FIELDS:
        assert all(
            (row[field] or "")
            in (row.raw_text.upper() if field == "level" else row.raw_text)
            for row in rows
        )
        held_out = [
            row for row in rows if row.held_out and labels[row.id][field] is not None
        ]
        assert (
            len(held_out) > 200
            and sum(row[field] == labels[row.id][field] for row in held_out)
            / len(held_out)
            >= 0.9
        )


def test_learns_new_layouts_from_examples(spark, tmp_path):
    examples = create_small_df(spark, generate_examples(1, 30), EXAMPLE_SCHEMA)
    LearnedLayout.train(examples).save(str(tmp_path / "model"))
    records, labels = zip(*generate_examples(2, 90))
    parsed = LearnedLayout.load(spark, str(tmp_path / "model")).parse(
        create_text_df(spark, [*records, "a\nb\nc\nd", "", None])
    )
    assert collect_by_id(parsed.filter("matched"), *FIELDS) == [
        tuple(label.values()) for label in labels
    ]


def test_partial_pattern_match_leaves_no_stale_fields(spark):
    label = {"timestamp": "1", "level": "INFO", "service": "a-b", "message": "m"}
    records = ["t=1 l=info s=a-b first=m", "t=1 l=info s=a-b second=m"]
    examples = create_small_df(
        spark, [(text, label) for text in records], EXAMPLE_SCHEMA
    )
    assert (
        collect_by_id(
            LearnedLayout.train(examples).parse(create_text_df(spark, records)), *FIELDS
        )
        == [tuple(label.values())] * 2
    )


@pytest.mark.parametrize("plan", [{}, LARGE_SCALE_SETTINGS])
def test_learns_every_labelled_layout_at_high_cardinality(spark, plan):
    train_label = {
        "timestamp": "17",
        "level": "WARN",
        "service": "cart",
        "message": "out of stock",
    }
    test_label = {
        "timestamp": "204",
        "level": "INFO",
        "service": "mail",
        "message": "sent",
    }
    separators = product("|;#%&*+/@~^", repeat=2)
    layouts = [
        f"{{timestamp}}{sep1}{{level}}{sep2}{{service}} > {{message}}"
        for sep1, sep2 in separators
    ]
    examples = create_small_df(
        spark,
        [(layout.format(**train_label), train_label) for layout in layouts],
        EXAMPLE_SCHEMA,
    )
    with settings(spark, plan):
        parsed = LearnedLayout.train(examples).parse(
            create_text_df(spark, [layout.format(**test_label) for layout in layouts])
        )
        assert collect_by_id(parsed, *FIELDS) == [tuple(test_label.values())] * 121


def test_learned_parser_promotes_records_unmatched_by_regex(spark, large_sample):
    labels = load_labels(spark, large_sample)
    rows = learning.promote_learned_parser(spark, large_sample).collect()
    assert sorted(row.id for row in rows) == sorted(
        row.id for row in pending_rows(spark, large_sample).collect()
    )
    held_out = {
        id: label for id, label in labels.items() if id % 5 == 0 and label.timestamp
    }
    predictions_and_labels = [
        (row, held_out[row.id])
        for row in rows
        if row.parsed_by == "learned" and row.id in held_out
    ]
    for field in FIELDS:
        correct = [
            row[field] == label[field]
            for row, label in predictions_and_labels
            if label[field] is not None
        ]
        assert len(correct) > 30 and sum(correct) / len(correct) >= 0.8


def test_prompt_examples_match_brute_force_nearest_neighbours(spark, sample_data):
    def tokenize(text):
        tokens = re.findall(f"[A-Za-z0-9]+|[{re.escape(punctuation)}]", text)
        return frozenset(
            token.lower() for token in tokens if not re.search("[0-9]", token)
        )

    data_dir = str(sample_data / "sf0.01")
    scores_by_id = defaultdict(list)
    token_sets = {
        id: tokenize(text)
        for id, text in collect_sorted(load_bronze(spark, data_dir), "id", "raw_text")
    }
    labelled_ids = load_labels(spark, data_dir).keys() & token_sets.keys()

    def jaccard_similarity(left_id, right_id):
        return len(token_sets[left_id] & token_sets[right_id]) / max(
            len(token_sets[left_id] | token_sets[right_id]), 1
        )

    for id, rank, example_id, score in collect_sorted(
        learning.pick_prompt_examples(spark, data_dir)
    ):
        assert (rank, score) == (
            len(scores_by_id[id]) + 1,
            jaccard_similarity(id, example_id),
        ) and example_id in labelled_ids - {id}
        scores_by_id[id].append(score)
    assert len(scores_by_id) > 100
    for (id,) in collect_sorted(filter_unmatched(pending_rows(spark, data_dir)), "id"):
        top_scores = sorted(
            (jaccard_similarity(id, other_id) for other_id in labelled_ids - {id}),
            reverse=True,
        )[:3]
        assert scores_by_id.pop(id, []) == [
            score for score in top_scores if score >= 0.5
        ]
    assert not scores_by_id


def test_small_vocabulary_does_not_rank_all_pairs(spark, monkeypatch):
    candidate_counts = []
    original_first = prompts._first

    def spy_first(df, *args):
        candidate_counts.append(df.count())
        return original_first(df, *args)

    monkeypatch.setattr(prompts, "_first", spy_first)
    lines = [
        "served one page " + " ".join(words)
        for words in product("ab", "cd", "ef", "gh", "ij", "kl", "mn", "op")
    ]
    records = create_text_df(spark, lines)
    result = prompts.find_nearest_examples(
        records, records.withColumn("label", F.lit("read"))
    )
    expected = [(id, rank, 10 / 12) for id in range(len(lines)) for rank in (1, 2, 3)]
    assert collect_sorted(result, "id", "place", "similarity") == expected
    assert max(candidate_counts) <= 8 * len(lines)


def test_tile_size_does_not_affect_nearest_examples(spark, monkeypatch):
    rng = Random(9)
    records = create_text_df(
        spark,
        [" ".join(rng.sample("abcdefghijkl", rng.randrange(8))) for _ in range(150)],
    )
    examples = records.filter("id % 3 > 0").withColumn("label", F.lit("read"))
    baseline = collect_sorted(prompts.find_nearest_examples(records, examples))
    monkeypatch.setattr(prompts, "_TILE_SETS", 5)
    assert (
        baseline
        and collect_sorted(prompts.find_nearest_examples(records, examples)) == baseline
    )


@pytest.mark.parametrize(
    "job", [learning.pick_prompt_examples, learning.cluster_unparsed_layouts]
)
def test_large_scale_settings_do_not_affect_results(spark, awkward_data, job):
    baseline = collect_sorted(job(spark, awkward_data))
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert baseline and collect_sorted(job(spark, awkward_data)) == baseline


def test_forecast_beats_mean_baseline(spark, large_sample):
    loads = collect_sorted(load_bronze(spark, large_sample), "ingested_at", "source")
    test_day = loads[-1][0].date() - timedelta(days=1)
    history = Counter(source for time, source in loads if time.date() < test_day)
    hours = 24 * (test_day - loads[0][0].date()).days
    actual = Counter(
        (source, time.hour) for time, source in loads if time.date() == test_day
    )

    rows = learning.forecast_source_volume(spark, large_sample).collect()
    assert sorted(
        (row.source, row.hour_start.date(), row.hour_start.hour, row.actual)
        for row in rows
    ) == [
        (source, test_day, hour, actual[source, hour])
        for source in sorted(history)
        for hour in range(24)
    ]
    assert all(math.isfinite(row.forecast) and row.forecast >= 0 for row in rows)
    baseline_error = sum(abs(row.actual - history[row.source] / hours) for row in rows)
    assert sum(abs(row.actual - row.forecast) for row in rows) <= 0.5 * baseline_error


def test_forecast_ignores_spikes_and_target_day(spark):
    daily_counts = [2, 2, 90, 2, 50, 1]
    loads = [
        ("app", day) for day, count in enumerate(daily_counts) for _ in range(count)
    ] + [("rare", 0), ("new", 4)]
    bronze = create_bronze_df(
        spark,
        [bronze_row(0, source=source, ingested=day * 86_400) for source, day in loads],
    )
    forecast = forecast_volume(bronze)
    assert forecast.count() == 48
    assert collect_sorted(forecast.filter("forecast > 0 OR actual > 0")) == [
        ("app", time_at(4 * 86_400), 50, 2.0)
    ]


def test_forecast_is_robust_to_old_outlier_timestamp(spark):
    days = [-5000, *range(30)]
    forecast = forecast_volume(
        create_bronze_df(spark, [bronze_row(0, ingested=day * 86_400) for day in days])
    )
    assert collect_sorted(forecast.filter("forecast > 0")) == [
        ("app", time_at(28 * 86_400), 1, 1.0)
    ]


def test_forecast_predicts_no_volume_for_inactive_source(spark):
    loads = [("retired", day) for day in range(14)] + [
        ("app", day) for day in range(60)
    ]
    bronze = create_bronze_df(
        spark,
        [bronze_row(0, source=source, ingested=day * 86_400) for source, day in loads],
    )
    assert collect_sorted(forecast_volume(bronze).filter("forecast > 0"), "source") == [
        ("app",)
    ]


def test_forecast_uses_long_term_history(spark):
    days = [day for day in range(102) for _ in range(11 if day < 70 else 1)]
    forecast = forecast_volume(
        create_bronze_df(spark, [bronze_row(0, ingested=day * 86_400) for day in days])
    )
    assert collect_sorted(forecast.filter("forecast > 0"), "actual", "forecast") == [
        (1, 11.0)
    ]


def test_few_templates_cover_sample_and_retain_constant_tokens(spark, sample_data):
    mined = (
        mine_statements(load_silver(spark, str(sample_data / "sf0.01")))
        .filter("timestamp IS NOT NULL")
        .collect()
    )
    top_templates = Counter(row.template for row in mined).most_common(len(mined) // 10)
    assert sum(count for _, count in top_templates) >= 0.8 * len(mined)
    assert sum(
        bool(re.search(r"[^\W\d]{2}", row.template)) for row in mined
    ) >= 0.95 * len(mined)


def test_mines_templates_without_masking_rules(spark):
    names = [first + second for first in "abcdefgh" for second in "uvwxyz"]
    templates = [
        "Login by user=<*> failed",
        "Login by user=<*> worked",
        "Moved /home/<*> away",
        "<*> left",
        "Idle",
    ]
    cases = [(template, name) for template in templates for name in names]
    rows = [
        silver_row(id, template.replace("<*>", name))
        for id, (template, name) in enumerate(cases)
    ]
    expected = [(template, [name] * template.count("<*>")) for template, name in cases]
    assert (
        collect_by_id(
            mine_statements(create_silver_df(spark, rows)), "template", "variables"
        )
        == expected
    )


def test_template_and_variables_reconstruct_message(spark, awkward_data):
    silver = load_silver(spark, awkward_data)
    rows = mine_statements(silver).collect()
    assert len(rows) == silver.count()
    for row in rows:
        segments = zip(row.template.split("<*>"), [*row.variables, ""], strict=True)
        assert "".join(constant + variable for constant, variable in segments) == (
            row.message or ""
        )


def test_each_layout_maps_to_one_cluster(spark):
    records = [record for record, _ in generate_examples(3, 90)]
    clusters = LayoutClusters(create_text_df(spark, [*records, "", " "]))
    layouts_by_cluster = defaultdict(set)
    for id, cluster in collect_sorted(clusters.assignments()):
        layouts_by_cluster[cluster].add(
            id % len(LAYOUTS) if id < len(records) else "blank"
        )
    assert sorted(map(len, layouts_by_cluster.values())) == [1, 1, 1, 1]
    representatives = clusters.examples().filter("place = 1").collect()
    assert sorted(row.records for row in representatives) == [2, 30, 30, 30]
    assert all(row.example == [*records, ""][row.example_id] for row in representatives)


def test_distinct_layouts_are_not_merged_regardless_of_count_or_frequency(spark):
    separators = product("|;#%&*+@~^!", repeat=3)
    common = [
        f"[2025-03-08 12:00:00] cart{sep1}WARN{sep2}42{sep3}out of stock again"
        for sep1, sep2, sep3 in separators
    ]
    rare = [
        f"[2025-03-08 12:00:00] {suffix}"
        for suffix in ("info (cart): out of stock", "level=warn;svc=cart")
    ]
    layouts = collect_by_id(
        LayoutClusters(create_text_df(spark, [*common, *common, *rare])).assignments(),
        "layout",
    )
    assert len(set(layouts)) == len(common) + len(rare) == 1333
    assert layouts[: len(common)] == layouts[len(common) : -len(rare)]


def test_cluster_purity_for_known_sample_layouts(spark, sample_data):
    records = filter_unmatched(load_bronze(spark, str(sample_data / "sf0.01")))
    rows = records.join(LayoutClusters(records).assignments(), "id").collect()
    cluster_sizes = Counter(row.layout for row in rows)
    for prefix_pattern in (
        "ts=",
        r'\{"time"',
        r"[\d :.-]+\| ",
        r"\[[\d :-]+\] [a-z]+ \(",
        r"\s*at \w+\.",
        "Caused by",
    ):
        match_counts = Counter(
            row.layout for row in rows if re.match(prefix_pattern, row.raw_text)
        )
        ((cluster, count),) = match_counts.most_common(1)
        assert (
            count >= 0.95 * match_counts.total()
            and count >= 0.75 * cluster_sizes[cluster]
        ), prefix_pattern
