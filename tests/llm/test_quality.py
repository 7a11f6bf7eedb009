import random
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_zipf_text,
    count_text_shuffles,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.rows import bag, collect_rows
from tillhouse.llm.quality import STATISTICS, QualityRules, apply_quality_rules

COOKIE_NOTICE = "We use cookies to remember " + " ".join(f"thing{n}" for n in range(20))


def compute_reference_statistics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b\n", "#é\t", "\n"], [9, 3, 1, 1], k=length))
        for length in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        random_texts[-1],
        generate_zipf_text(rng, 300_000, vocabulary=6),
    ]
    result_df = apply_quality_rules(documents(spark, enumerate(texts)))
    assert sorted(collect_rows(result_df, "doc_id", *STATISTICS)) == [
        (n, *compute_reference_statistics(text)) for n, text in enumerate(texts)
    ]


def test_base_rule_threshold_boundaries(spark):
    def build_text(num_repeated, num_unique):
        return " ".join(
            map(
                str,
                [
                    *range(num_repeated),
                    *range(100, 100 + num_unique),
                    *range(num_repeated),
                ],
            )
        )

    texts = [build_text(0, 19), build_text(0, 20), build_text(9, 42), build_text(9, 41)]
    flags = sorted(
        collect_rows(
            apply_quality_rules(documents(spark, enumerate(texts))),
            "doc_id",
            "base_failed",
            "kept",
        )
    )
    assert flags == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_counts_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(
    large_spark,
):
    rng = random.Random(2)
    bodies = {n: generate_zipf_text(rng, 60) for n in range(17)}
    hosts = ["busy"] * 6 + [None] * 6 + ["quiet"] * 5
    rows = [
        (n, f"{bodies[n]}\n {COOKIE_NOTICE.upper() if n % 2 else COOKIE_NOTICE}", host)
        for n, host in enumerate(hosts)
    ]
    rows += [
        (20, f"{COOKIE_NOTICE}\nhardly anything", "busy"),
        rows[1],
        rows[16],
        (None, f"{COOKIE_NOTICE}\n{bodies[0]}", "busy"),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(large_spark, rows))
    )

    cleaned_ids = {*range(1, 6), *range(7, 12)}
    expected = Counter(
        (n, bodies[n] if n in cleaned_ids else text, True)
        for n, text, _ in rows
        if n in bodies
    )
    expected += Counter([(20, "hardly anything", False), (None, bodies[0], True)])
    assert bag(result_df, "doc_id", "text", "kept") == expected
    assert preserves_conflicting_columns(result_df.toArrow())


def test_boilerplate_threshold_scales_with_host_size_and_keeps_one_copy(spark):
    rng = random.Random(3)
    docs_df = documents(
        spark,
        [
            (n, COOKIE_NOTICE if n < 10 else generate_zipf_text(rng, 30))
            for n in range(100)
        ],
    )
    for max_line_share, rejected_ids in ((0.1, []), (0.09, range(1, 10))):
        result_df = apply_quality_rules(
            docs_df, QualityRules(max_line_share=max_line_share)
        )
        assert sorted(collect_rows(result_df.where("NOT kept"), "doc_id")) == [
            (n,) for n in rejected_ids
        ]


def test_selecting_only_kept_flag_does_not_shuffle_text(large_spark, small_tables):
    flags_df = apply_quality_rules(
        large_spark.read.parquet(f"{small_tables}/documents.parquet")
    ).select("kept")
    assert count_text_shuffles(flags_df) == 0
