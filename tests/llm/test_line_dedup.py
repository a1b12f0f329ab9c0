"""Test the suffix array and line deduplication against brute-force pairwise suffix comparison."""

import random
from os.path import commonprefix

import pytest

from fundtrail.llm import jobs
from fundtrail.llm.columns import WHITE_SPACE
from fundtrail.llm.line_dedup import remove_repeated_lines
from fundtrail.llm.suffix_array import build_suffix_array, find_earlier_repeats
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import make_documents, with_clashing_columns


def iter_longest_previous_matches(sequences):
    """Yield (sequence ID, position, length) for each suffix's longest common prefix with an earlier suffix."""
    suffixes_by_symbol = {}
    for sequence_id, sequence in enumerate(sequences):
        for position, symbol in enumerate(sequence):
            previous_suffixes, suffix = (
                suffixes_by_symbol.setdefault(symbol, []),
                sequence[position:],
            )
            yield sequence_id, position, max(
                (len(commonprefix([suffix, other])) for other in previous_suffixes),
                default=0,
            )
            previous_suffixes.append(suffix)


def brute_force_dedup(rows, min_lines=1, min_chars=20):
    rows = sorted(rows)
    lines_per_doc = [text.split("\n") for _, text in rows]
    nonblank_lines = [
        [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.strip(WHITE_SPACE))
        ]
        for lines in lines_per_doc
    ]
    removed_per_doc = [set() for _ in rows]
    for doc_index, position, length in iter_longest_previous_matches(
        [[line for _, line in lines] for lines in nonblank_lines]
    ):
        run = nonblank_lines[doc_index][position : position + length]
        if length >= min_lines and sum(len(line) for _, line in run) >= min_chars:
            removed_per_doc[doc_index].update(range(run[0][0], run[-1][0] + 1))
    return [
        (
            doc_id,
            "\n".join(line for n, line in enumerate(lines) if n not in removed),
            len(removed),
        )
        for (doc_id, _), lines, removed in zip(rows, lines_per_doc, removed_per_doc)
    ]


def generate_repetitive_sequences(seed):
    rng = random.Random(seed)
    sequences = [
        rng.choices(range(4), [8, 3, 1, 1], k=rng.randint(1, 24)) for _ in range(40)
    ]
    sequences += [[0] * 21, [1, 2] * 9]
    for unique_symbol in range(100, 130):
        variant = list(rng.choice(sequences))[rng.randint(0, 2) :]
        variant.insert(rng.randint(0, len(variant)), rng.choice([unique_symbol, 0]))
        sequences += [variant] * rng.randint(1, 2)
    rng.shuffle(sequences)
    return sequences


def select_result_columns(df):
    return df.select("doc_id", "text", "n_removed_lines")


def test_suffix_ranks_lcp_and_repeats_match_brute_force(spark):
    sequences = generate_repetitive_sequences(1)
    rows = [
        (n, position, symbol)
        for n, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
    ]
    index = build_suffix_array(
        make_df(spark, "sequence long, position int, symbol int", rows)
    )

    suffix_rows = index.suffixes.collect()
    alphabet = {sequences[row.sequence][row.position]: row.head for row in suffix_rows}
    ranked_suffixes = [
        (
            row.rank,
            [alphabet[s] for s in sequences[row.sequence][row.position : row.end]],
        )
        for row in suffix_rows
    ]
    sorted_suffixes = sorted(suffix for _, suffix in ranked_suffixes)
    assert all(
        rank == sorted_suffixes.index(suffix) for rank, suffix in ranked_suffixes
    )

    distinct_suffixes = sorted(dict(ranked_suffixes).items())
    next_suffixes = [suffix for _, suffix in distinct_suffixes[1:]] + [[]]
    assert_rows_equal(
        index.lcp,
        [
            (rank, len(commonprefix([a, b])))
            for (rank, a), b in zip(distinct_suffixes, next_suffixes)
        ],
    )
    assert_rows_equal(
        find_earlier_repeats(index),
        [repeat for repeat in iter_longest_previous_matches(sequences) if repeat[2]],
    )


@pytest.mark.parametrize("min_lines, min_chars", [(1, 20), (6, 0)])
def test_removes_repeated_runs_meeting_length_thresholds(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_by_symbol = {
        0: "}",
        1: "short one",
        2: "a line that is long enough alone",
        3: "é",
    }
    rows = [
        (
            n,
            "".join(
                line_by_symbol.get(s, str(s))
                + rng.choice(["\n", "\n", " \r\n", "\n\n"])
                for s in sequence
            ),
        )
        for n, sequence in enumerate(generate_repetitive_sequences(min_lines))
    ]
    result_df = remove_repeated_lines(make_documents(spark, rows), min_lines, min_chars)
    assert_rows_equal(
        select_result_columns(result_df), brute_force_dedup(rows, min_lines, min_chars)
    )


def test_job_matches_brute_force(spark, sample_dir):
    rows = (
        jobs.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        select_result_columns(jobs.texts_without_repeats(spark, sample_dir)),
        brute_force_dedup(rows),
    )


def test_handles_edge_cases(spark):
    notice = "Subscribe to our newsletter"
    unique_line = "A line that only this document has"
    long_text = "\n".join(f"line number {n} of a very long text" for n in range(40_000))
    rows = [
        (None, notice),
        (1, None),
        (2, ""),
        (3, f"{notice}\nOk\n}}"),
        (4, f"Top\n\n{notice}\n\nOk\nEnd\n}}"),
    ]
    rows += [(5, unique_line), (5, unique_line), (6, f"{long_text}\n{notice}")]
    documents_df = with_clashing_columns(make_documents(spark, rows))
    result_df = remove_repeated_lines(documents_df)
    assert result_df.columns == [
        *documents_df.columns,
        "removed_runs",
        "n_removed_lines",
    ]
    expected = [
        (None, "", [(0, 0)]),
        (1, None, []),
        (2, "", []),
        (*rows[3], []),
        (4, "Top\n\nEnd\n}", [(2, 4)]),
    ]
    expected += [
        (5, unique_line, []),
        (5, unique_line, []),
        (6, long_text, [(40_000, 40_000)]),
    ]
    assert_rows_equal(result_df.select("doc_id", "text", "removed_runs"), expected)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents(spark, [])).isEmpty()
