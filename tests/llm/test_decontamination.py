"""Tests for benchmark decontamination."""

from collections import Counter
from random import Random

import pytest

from tests.frames import row_multiset, create_df
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.queries import benchmark_leaks

# The questions and the names in them are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} walks {2} to the market and meets {1}, who has carried {3} of apples there. "
    "If {4} buys half of them from {1}, how much does {5} carry over the {6} on the way home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Asha", "Ben", "3 km", "8 kilograms", "Asha", "Asha", "3 km"
)
SHORT_QUESTION = "What is the cube root of 27?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "Yes or no?"),
    (4, None),
    (5, ""),
    (6, "1 2, 3 4, 5, 6, 7, 8, 9, 10, 11, 12"),
]


def make_question_variant(walker, seller, kilometres):
    return QUESTION_TEMPLATE.format(
        walker,
        seller,
        f"{kilometres} km",
        "8 kilograms",
        walker,
        walker,
        f"{kilometres} km",
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_conflicting_columns(
        create_df(spark, "item_id int, text string", *BENCHMARK_ITEMS, *BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_detects_copies_and_consistent_variants_without_false_positives(
    spark, configure, benchmark, settings
):
    configure(settings)
    contaminated = {
        f"{generate_text(1, 50)} {ORIGINAL_QUESTION} {generate_text(2, 50)}": (
            1,
            False,
        ),
        ORIGINAL_QUESTION.upper().replace(" ", " |\n"): (1, False),
        ORIGINAL_QUESTION.lower()[:90]: (1, False),
        QUESTION_TEMPLATE.format(
            "Mary Ann",
            "Li",
            "2.5 miles",
            "forty-two lbs",
            "Mary Ann",
            "Mary Ann",
            "2.5 miles",
        ): (1, True),
        QUESTION_TEMPLATE.format(
            "Ben", "Asha", "7km", "8 kilograms", "Ben", "Ben", "7km"
        ): (1, True),
        "Quiz: what is the cube root of 1,000? Ten.": (2, True),
    }
    clean_texts = [
        QUESTION_TEMPLATE.format(
            "Cleo", "Dev", "4 km", "9 kilograms", "Dev", "Emil", "4 km"
        ),
        QUESTION_TEMPLATE.format(
            "Cleo", "Cleo", "4 km", "9 kilograms", "Cleo", "Cleo", "4 km"
        ),
        QUESTION_TEMPLATE.format(
            "Cleo", "Dev", "4 km", "9 kilograms", "Cleo", "Cleo", "5 km"
        ),
        "What is the cube root of Paris?",
        "Yes or no?",
        "9, 8, 7, 6, 5, 4, 3, 2, 1, 0, 9, 8",
        "what is the cube",
        "root of 27",
        generate_text(3, 500),
    ]
    docs = create_df(
        spark, "doc_id bigint, text string", *enumerate([*contaminated, *clean_texts])
    ).coalesce(1)
    actual = row_multiset(
        find_contamination(docs, benchmark), "doc_id", "item_id", "reparameterised"
    )
    assert actual == Counter(
        (doc_id, *match) for doc_id, match in enumerate(contaminated.values())
    )
    assert row_multiset(drop_contaminated(docs, benchmark), "text") == Counter(
        zip(clean_texts)
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_detects_variants_of_slot_heavy_items_without_false_positives(
    spark, configure, settings
):
    configure(settings)
    race_template = (
        "{} runs {} km in {} minutes. {} runs {} km in {} minutes. Who is faster"
    )
    list_templates = [
        "Find the mean of {}",
        "put these numbers in falling order: {}",
        "{}: which of them is not prime",
    ]
    list_templates = [
        template.format(", ".join(["{}", *map(str, range(n, 40, 4)), "{}"]))
        for n, template in enumerate(list_templates)
    ]
    templates = [race_template, "What is {} percent of {}", *list_templates]
    items = [
        race_template.format("Tom", 5, 30, "Ann", 8, 40),
        *(template.format(15, 240) for template in templates[1:]),
    ]
    contaminated = [
        (0, race_template.format("Raj", 6, 35, "Mia", 9, 45)),
        (0, race_template.format("Raj", 5, 30, "Ann", 8, 40)),
        *(
            (item_id, template.format(15, 80))
            for item_id, template in enumerate(templates[1:], 1)
        ),
    ]
    clean_texts = [
        race_template.format("Raj", 6, 35, "Raj", 9, 45),
        race_template.format("Raj", 6, 35, "Mia", 9, 45).replace("9 km", "9 miles"),
        race_template.format("Raj", 6, 35, "Mia", 9, 45).replace("runs", "swims"),
        "That is 20 percent of 80",
        ", ".join(map(str, range(20_000))),
    ]
    texts = [
        *(
            f"{generate_text(1, 30)}. {text}? {generate_text(2, 30)}"
            for _, text in contaminated
        ),
        *clean_texts,
    ]
    docs = create_documents_df(spark, *enumerate(texts))
    benchmark_df = create_df(spark, "item_id int, text string", *enumerate(items))
    leaks = find_contamination(docs, benchmark_df).orderBy("doc_id").collect()
    assert [
        (leak.item_id, texts[leak.doc_id][leak.start : leak.end]) for leak in leaks
    ] == contaminated
    assert all(leak.reparameterised for leak in leaks)
    assert [leak.n_windows for leak in leaks] == [
        max(len(text.split()) - 9, 1) for _, text in contaminated
    ]
    assert row_multiset(drop_contaminated(docs, benchmark_df), "text") == Counter(
        zip(clean_texts)
    )


def test_matches_full_variant_span_regardless_of_slot_positions(spark):
    rng, templates = Random(3), []
    for item_id in range(300):
        parts = [
            word + "x" * item_id
            for word in generate_text(item_id, rng.randint(2, 14)).split()
        ]
        parts += ["{}"] * rng.randint(3, 30)
        templates.append(", ".join(rng.sample(parts, len(parts))))
    items, texts = (
        [template.format(*range(start, start + 30)) for template in templates]
        for start in (0, 100)
    )
    benchmark_df = create_df(spark, "item_id int, text string", *enumerate(items))
    leaks_df = find_contamination(
        create_documents_df(spark, *enumerate(texts)), benchmark_df
    )
    expected = Counter((n, n, 0, len(text), True) for n, text in enumerate(texts))
    assert (
        row_multiset(leaks_df, "doc_id", "item_id", "start", "end", "reparameterised")
        == expected
    )


def test_locates_leak_at_end_of_long_text(spark, benchmark):
    text = f"🙂 {generate_text(4, 100_000)}. {ORIGINAL_QUESTION}"
    (leak,) = find_contamination(
        create_documents_df(spark, (1, text)), benchmark
    ).collect()
    assert text[leak.start : leak.end] == ORIGINAL_QUESTION.removesuffix("?")
    assert leak.n_windows == len(ORIGINAL_QUESTION.split()) - 9


@pytest.mark.parametrize("item_id", [None, 1])
def test_checks_slots_independently_for_items_with_duplicate_ids(spark, item_id):
    benchmark_df = create_df(
        spark,
        "item_id int, text string",
        (item_id, make_question_variant("Cleo", "Dev", 4)),
        (item_id, ORIGINAL_QUESTION),
    )
    docs = create_documents_df(spark, (7, make_question_variant("Emil", "Fay", 5)))
    assert row_multiset(
        find_contamination(docs, benchmark_df), "doc_id", "item_id"
    ) == {(7, item_id): 1}
    assert drop_contaminated(docs, benchmark_df).isEmpty()


def test_drop_contaminated_avoids_join_fan_out_for_items_sharing_a_template(
    spark, monkeypatch
):
    pair_counts = []
    original_consistent_passages = decontamination._consistent_passages
    monkeypatch.setattr(
        decontamination,
        "_consistent_passages",
        lambda df: pair_counts.append(df.count()) or original_consistent_passages(df),
    )
    items = [
        *(
            make_question_variant("Asha", "Ben", distance)
            for distance in range(10, 310)
        ),
        make_question_variant("Gus", "Gus", 2),
    ]
    clean_text = QUESTION_TEMPLATE.format(
        "Cleo", "Dev", "4 km", "9 kilograms", "Dev", "Emil", "4 km"
    )
    texts = [
        clean_text,
        items[0],
        make_question_variant("Cleo", "Dev", 999),
        make_question_variant("Hal", "Hal", 999),
    ]
    benchmark_df = create_df(spark, "item_id int, text string", *enumerate(items))
    assert row_multiset(
        drop_contaminated(create_documents_df(spark, *enumerate(texts)), benchmark_df),
        "text",
    ) == {(clean_text,): 1}
    num_slot_patterns = 2
    num_windows = len(ORIGINAL_QUESTION.split()) - 9
    assert pair_counts == [len(texts) * num_slot_patterns * num_windows]


def test_flags_single_changed_number_in_long_item_as_reparameterised(spark):
    template = f"{generate_text(1, 60)} {{}} {generate_text(2, 60)}"
    docs = create_documents_df(
        spark,
        (1, template.format(12)),
        (2, template.format(13)),
        (3, f"{generate_text(1, 60)} 13"),
    )
    leaks_df = find_contamination(
        docs, create_df(spark, "item_id int, text string", (1, template.format(12)))
    )
    assert row_multiset(leaks_df, "doc_id", "reparameterised") == {
        (1, False): 1,
        (2, True): 1,
        (3, False): 1,
    }


def test_detects_leak_in_chinese_text_without_spaces(spark):
    template = "一个水池有两根进水管甲管单独注满需要{}小时乙管单独注满需要多少小时"
    clean_text = "水池旁边有两根水管今天没有人来修理它们"
    docs = create_documents_df(
        spark,
        (0, f"今天的作业是{template.format(6)}请写出过程"),
        (1, template.format(15)),
        (2, clean_text),
    )
    leaks_df = find_contamination(
        docs, create_df(spark, "item_id int, text string", (1, template.format(6)))
    )
    assert row_multiset(leaks_df, "doc_id", "reparameterised") == {
        (0, False): 1,
        (1, True): 1,
    }


def test_saturated_filter_does_not_change_results(spark, benchmark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    docs = create_documents_df(spark, (1, generate_text(1, 300)), (2, SHORT_QUESTION))
    assert row_multiset(find_contamination(docs, benchmark), "doc_id", "item_id") == {
        (2, 2): 1
    }


def test_handles_edge_case_rows(spark, benchmark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            *make_edge_case_rows(),
            (None, SHORT_QUESTION),
            (907, SHORT_QUESTION),
            (907, SHORT_QUESTION),
        ),
        "item_id",
    )
    assert row_multiset(find_contamination(docs, benchmark), "doc_id", "item_id") == {
        (None, 2): 1,
        (907, 2): 1,
    }
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert row_multiset(clean_df, "doc_id", "text") == Counter(make_edge_case_rows())


def test_empty_corpus_or_benchmark_has_no_matches(spark, benchmark):
    assert find_contamination(create_documents_df(spark), benchmark).isEmpty()
    assert (
        drop_contaminated(
            create_documents_df(spark, (1, SHORT_QUESTION)), benchmark.limit(0)
        ).count()
        == 1
    )


def test_sample_leaks_match_substring_search(spark, samples):
    items = read_sample_rows(samples, "benchmark", "item_id", "text", scale="sf0.01")
    texts = read_sample_rows(samples, "documents", "doc_id", "text", scale="sf0.01")
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item_text in items
        if item_text[:70] in text or item_text[-70:] in text
    }
    assert len(expected) > 10
    assert (
        set(
            row_multiset(
                benchmark_leaks(spark, str(samples / "sf0.01")), "doc_id", "item_id"
            )
        )
        == expected
    )
