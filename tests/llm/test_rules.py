from __future__ import annotations

import random
import re
from collections import Counter

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df, generate_edge_case_rows, generate_text
from votetrail.llm import rules


def expected_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "\n", "#\r"], k=n)) for n in range(60)
    ]
    rows = [
        *generate_edge_case_rows(),
        *enumerate([*random_texts, "a a a", "a a a a", "go " * 50_000], 100),
    ]
    results = rules.evaluate_rules(make_documents_df(spark, rows)).collect()
    assert_rows_equal(
        [row[:6] for row in results],
        [(doc_id, *expected_metrics(text or "")) for doc_id, text in rows],
    )


def test_policies_and_ablations_run_on_stored_rule_bitmasks(spark, tmp_path):
    clean_text = generate_text(random.Random(2), 80)
    texts = [
        clean_text,
        clean_text.upper(),
        "SHORT SHOUT",
        clean_text + "\nmenu" * 9,
        clean_text.replace(" ", " # "),
    ]
    rules.evaluate_rules(make_documents_df(spark, enumerate(texts))).write.parquet(
        f"{tmp_path}/ledger"
    )
    results_df = spark.read.parquet(f"{tmp_path}/ledger")

    def get_kept_ids(policy):
        return {
            row.doc_id
            for row in rules.apply_policy(results_df, policy).collect()
            if row.kept
        }

    assert get_kept_ids(rules.BASE_POLICY) == {0, 1, 3, 4} and get_kept_ids(
        rules.CURRENT_POLICY
    ) == {0, 3}
    assert get_kept_ids(
        rules.FilterPolicy(3, hard=0, soft=rules.build_rule_mask("repeated_lines"))
    ) == {0, 1, 2, 4}
    shouting_mask = rules.build_rule_mask("shouting")
    combined_mask = rules.build_rule_mask("shouting", "too_short")
    assert_rows_equal(
        rules.compute_rule_ablation(results_df).where(
            "rule IN ('shouting', 'too_short', 'repeated_windows')"
        ),
        [
            (1, "shouting", 2, 0, 0, shouting_mask),
            (2, "shouting", 2, 1, 80, shouting_mask),
            (1, "too_short", 1, 1, 2, combined_mask),
            (2, "too_short", 1, 0, 0, combined_mask),
            (1, "repeated_windows", 0, 0, 0, None),
            (2, "repeated_windows", 0, 0, 0, None),
        ],
    )


def test_rule_plan_splits_text_once_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    rules.evaluate_rules(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count("array_remove") == 1
    )
