from collections import Counter

from pricepanel.llm.quality import QualityRules, filter_by_quality, quality_report
from pricepanel.llm.queries import quality_verdicts
from tests.llm.corpora import (
    assert_passed_through,
    sorted_rows,
    make_documents,
    edge_case_rows,
    make_text,
    sample_rows,
    split_words,
)


def reference_quality_metrics(doc_id, text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_sample_base_metrics_match_reference(spark, test_data, sample_dir):
    result = quality_verdicts(spark, sample_dir).collect()
    assert sorted_rows(r[:7] for r in result) == sorted_rows(
        reference_quality_metrics(*r) for r in sample_rows(test_data)
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_base_rule_thresholds_and_edge_cases(spark):
    rows = [(1, make_text(1, 49)), (2, make_text(2, 50)), (5, "a\n \n \na\na \na")]
    rows += [
        (3, "la " * 30 + make_text(3, 30)),
        (4, "la " * 31 + make_text(4, 30)),
        *edge_case_rows(),
    ]
    result = quality_report(make_documents(spark, rows)).collect()
    assert sorted_rows(row[:7] for row in result) == sorted_rows(
        reference_quality_metrics(*row) for row in rows
    )
    assert {row.doc_id for row in result if row.kept} == {2, 3, 905, 907, 908, None, -5}


def test_removes_boilerplate_only_above_both_per_host_thresholds(spark):
    def make_page(n, *lines):
        return "\n".join([make_text(n, 50), *lines])

    # Synthetic boilerplate.
    notice = make_text("notice", 50)
    rules = QualityRules(max_line_docs=2, max_line_share=0.25)
    with_boilerplate = [
        (1, make_page(1, "Page 12 of Élan"), None),
        (2, make_page(2, " page  34 OF élan", "Page 56 of Élan"), ""),
        (3, make_page(3, "Page 78 of Élan"), None),
        (4, make_page(4, notice), "news"),
        (5, make_page(5, notice), "news"),
    ]
    short_after_cleaning = [(6, f"{make_text(6, 49)}\n{notice}", "news")]
    low_count = [(7, make_page(7, "Home", "Home", "Home"), "blog")]
    low_count += [(8, make_page(8, "Home", notice), "blog")] * 3
    low_share = [(n, make_page(n, *["Cart"] * (n < 13)), "shop") for n in range(10, 22)]
    docs = make_documents(
        spark,
        with_boilerplate
        + short_after_cleaning
        + low_count
        + low_share
        + [(30, None, None)],
    )

    report = quality_report(docs, rules=rules).filter("n_removed_lines > 0").collect()
    assert {
        r.doc_id: (r.n_removed_lines, r.n_removed_words, r.kept) for r in report
    } == {
        1: (1, 4, True),
        2: (2, 8, True),
        3: (1, 4, True),
        4: (1, 50, True),
        5: (1, 50, True),
        6: (1, 50, False),
    }
    filtered_docs = filter_by_quality(docs, rules=rules)
    expected = (
        [(n, make_page(n), host) for n, _, host in with_boilerplate]
        + low_count
        + low_share
    )
    assert sorted_rows(
        filtered_docs.select("doc_id", "text", "source").collect()
    ) == sorted_rows(expected)
    assert_passed_through(filtered_docs, docs)


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    rows = [(n, make_text("mirrored", 60, 10)) for n in range(40)]
    assert sorted_rows(
        filter_by_quality(make_documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    ) == sorted_rows(rows)


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # The text deliberately contains an invalid UTF-8 byte (0xFF).
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF2062') AS text, 'web' AS source")
    assert quality_report(docs).first()[:3] == (1, 2, 3)


def test_empty_input_returns_no_rows(spark):
    assert quality_report(make_documents(spark, [])).collect() == []
