from __future__ import annotations

from collections import Counter

import pyarrow.compute as pc

from curbtime.llm import jobs
from curbtime.llm.quality import (
    blocked_words_rule,
    evaluate_quality,
    learn_blocked_words,
    plan_cascade,
)
from curbtime.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    row_counts,
    words_of,
)


def reference_quality_metrics(text: str | None) -> list:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    ]


def test_quality_metrics_match_reference(spark, rng):
    fragments = ["a", "b ", "é ", "c\n", "\n", " ", "#|", "\r\n", "\xa0", "🙂 "]
    ngram = random_text(rng, 5)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += [f"{ngram} {random_text(rng, size)} {ngram}" for size in (39, 40, 150_000)]
    texts += [random_text(rng, 9), random_text(rng, 10), "a a a a a a"]
    actual = collect_by_doc_id(evaluate_quality(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert list(actual[doc_id].values())[1:7] == reference_quality_metrics(text)
        assert not (actual[doc_id]["base_failed"] and actual[doc_id]["kept"])


def test_each_default_rule_rejects_matching_low_quality_text(spark, rng):
    text = random_text(rng, 40)
    # Synthetic, deliberately degraded texts, keyed by the rule expected to reject them.
    cases = {
        None: text,
        "base": "too short",
        "symbols": text.replace(" ", " | "),
        "exclamations": text.replace(" ", "! "),
        "word_length": " ".join(word * 5 for word in text.split()),
        "capitals": text.upper(),
        "few_letters": " ".join(str(number) for number in range(1000, 1040)),
        "duplicate_lines": "\nread more\n".join(random_text(rng, 4) for _ in range(12)),
    }
    actual = collect_by_doc_id(
        evaluate_quality(documents(spark, enumerate(cases.values())))
    )
    assert [actual[n]["rejected_by"] for n in range(len(cases))] == list(cases)
    assert [doc_id for doc_id, row in actual.items() if row["kept"]] == [0]


def test_cascade_orders_rules_by_marginal_rejections_per_cost_and_skips_rejected_rows(
    spark, rng
):
    evaluated_count = spark.sparkContext.accumulator(0)

    def make_substring_rule(word, cost):
        def rule(texts):
            sum(range(cost * len(texts)))
            return pc.match_substring(texts, word).to_numpy(zero_copy_only=False)

        return rule

    def instrumented_rule(texts):
        evaluated_count.add(len(texts))
        return make_substring_rule("OFTEN", 300_000)(texts)

    tags = ["OFTEN"] * 30 + ["SELDOM"] * 3 + [""] * 27
    docs_df = documents(
        spark, [(n, f"{random_text(rng, 20)} {tag}") for n, tag in enumerate(tags)]
    )
    rules = {
        "dear": instrumented_rule,
        "weak": make_substring_rule("SELDOM", 20_000),
        "best": make_substring_rule("OFTEN", 20_000),
    }
    steps = plan_cascade(docs_df, rules)
    assert [(step.rule, step.rejected_share) for step in steps] == [
        ("best", 0.5),
        ("weak", 0.1),
        ("dear", 0),
    ]
    result_df, evaluated_count.value = evaluate_quality(docs_df, rules), 0
    assert (
        row_counts(result_df, "kept") == {(True,): 27, (False,): 33}
        and evaluated_count.value == 27
    )


def test_blocked_words_are_learned_from_labels(spark, rng):
    # "Zorp" is a made-up toxic word.
    rows = [
        (n, f"common {random_text(rng, 20)}" + " Zorp, zorp!" * (n < 10))
        for n in range(100)
    ]
    labels = [(n, int(n < 10)) for n in range(5, 100)] + [(0, None), (None, 1)]
    docs_df = documents(spark, rows + [rows[0], (None, rows[0][1])])
    blocked_words = learn_blocked_words(
        docs_df, create_local_df(spark, labels, "doc_id bigint, toxic int")
    )
    assert blocked_words == ["zorp"]
    result_df = evaluate_quality(docs_df, {"words": blocked_words_rule(blocked_words)})
    assert row_counts(result_df, "kept") == {(True,): 90, (False,): 12}


def test_quality_job_agrees_with_sample_labels(spark, small_tables):
    labels_df = jobs.read_table(spark, small_tables, "labels")
    result_df = (
        jobs.quality_verdicts(spark, small_tables)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    categories_df = result_df.selectExpr(
        "IF(quality = 0, 'junk', IF(toxic = 1, 'toxic', 'clean')) AS kind", "int(kept)"
    )
    pass_rates = dict(categories_df.groupBy("kind").avg().collect())
    assert (
        pass_rates["clean"] >= 0.99
        and pass_rates["junk"] <= 0.05
        and pass_rates["toxic"] <= 0.25
    )
