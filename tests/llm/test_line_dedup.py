import random

import pytest

from pricepanel.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    rank_suffixes,
    find_repeated_lines,
)
from tests.llm.corpora import (
    assert_passed_through,
    sorted_rows,
    make_documents,
    edge_case_rows,
    make_text,
)


def reference_line_dedup(rows, min_lines, min_chars):
    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank_lines = [
            (n, line.strip()) for n, line in enumerate(lines) if line.strip()
        ]
        deleted = set()
        for start, (_, line) in enumerate(non_blank_lines):
            for run_length in {min_lines, 1 if len(line) >= min_chars else min_lines}:
                line_numbers, run = zip(*non_blank_lines[start : start + run_length])
                if len(run) == run_length:
                    deleted.update(line_numbers if run in seen else ())
                    seen.add(run)
        yield doc_id, "\n".join(
            x for n, x in enumerate(lines) if n not in deleted
        ), len(deleted)


def make_overlapping_rows(n_docs):
    rng = random.Random(0)
    lines = ["a", "b", " b\r", "c", "d", "e", "", "a long line", "another long line"]
    return [
        (n, "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randint(1, 25))))
        for n in range(n_docs)
    ] + [(100, "x\n" * 9), (101, "p\nq\n" * 6)]


@pytest.mark.parametrize(
    ("min_lines", "min_chars"), [(1, 50), (2, 10), (3, 12), (5, 99)]
)
def test_dedup_matches_sequential_reference(spark, min_lines, min_chars):
    rows = make_overlapping_rows(60)
    result = dedup_lines(make_documents(spark, rows), min_lines, min_chars).collect()
    expected = reference_line_dedup(rows, min_lines, min_chars)
    assert sorted_rows((r.doc_id, r.text, r.n_removed) for r in result) == sorted_rows(
        expected
    )


def test_ranks_match_suffix_array_positions(spark):
    lines = find_repeated_lines(make_documents(spark, make_overlapping_rows(20)))
    line_ids = {(row.doc_id, row.place): row.line_id for row in lines.collect()}

    def get_suffix(doc_id, position):
        line_id = line_ids.get((doc_id, position))
        return () if line_id is None else (line_id, *get_suffix(doc_id, position + 1))

    sorted_suffixes = sorted(get_suffix(*start) for start in line_ids)
    ranks = {
        (r.doc_id, r.place): r.rank
        for r in rank_suffixes(lines).orderBy("depth").collect()
    }
    assert ranks == {
        start: sorted_suffixes.index(get_suffix(*start)) for start in line_ids
    }


def test_reports_maximal_duplicate_run_with_source(spark):
    run = "a\nb\nc\nd\ne\nf\ng"
    rows = [
        (1, f"one\n\n{run}\ntwo"),
        (2, f"three\n{run}\nfour\na"),
        (3, None),
        (4, ""),
    ]
    rows.append((5, "again\n" * 14))
    result = dedup_lines(make_documents(spark, rows))
    assert sorted(result.collect()) == [
        (1, rows[0][1], 10, 0, []),
        (2, "three\nfour", 10, 8, [(1, 7, 1, 2), (9, 1, 1, 2)]),
        (3, None, 0, 0, []),
        (4, "", 0, 0, []),
        (5, "again\n", 15, 13, [(1, 13, 5, 0)]),
    ]
    assert "Python" not in result._jdf.queryExecution().optimizedPlan().toString()


def test_deduplicates_short_footer_between_unique_lines(spark):
    docs = make_documents(
        spark, [(n, f"above {n}\nContact us\nbelow {n}") for n in range(4)]
    )
    expected = [(0, "above 0\nContact us\nbelow 0")]
    expected += [(n, f"above {n}\nbelow {n}") for n in range(1, 4)]
    for dedup in (dedup_lines, drop_repeated_lines):
        assert sorted(dedup(docs).select("doc_id", "text").collect()) == expected


def test_keeps_edge_case_rows_and_drops_documents_emptied_by_dedup(spark):
    duplicate_text = make_text("long", 24, 12)
    docs = make_documents(
        spark,
        [
            *edge_case_rows(),
            (950, f"{duplicate_text}\n"),
            (None, f"own\n{duplicate_text}"),
        ],
    )
    docs = docs.selectExpr("*", "-1L AS n_chars")
    deduped_docs = drop_repeated_lines(docs)
    expected = [(None, "own", 3), *((*row, -1) for row in edge_case_rows())]
    assert sorted_rows(
        deduped_docs.select("doc_id", "text", "n_chars").collect()
    ) == sorted_rows(expected)
    assert_passed_through(deduped_docs, docs)


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
