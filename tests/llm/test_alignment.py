"""Tests for token alignment against a reference that runs both tokenizers on full texts and intersects the offsets."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.llm import alignment
from shelfcast.llm.alignment import (
    align_documents,
    count_links,
    score_links,
    find_shared_boundaries,
)
from shelfcast.llm.queries import token_alignment_report
from shelfcast.llm.tokenizer_pair import DEFAULT_PIECE_MODEL
from shelfcast.llm.vocabulary import resolve_vocabulary_path
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_docs_df,
    with_conflicting_columns,
)
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS


@pytest.fixture(scope="module")
def plain_groups(tokenizer):
    """Return a reference function that splits a text into alignment groups, each a pair of token ID lists."""
    a_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(None, DEFAULT_PIECE_MODEL))
    )

    def get_piece_bytes(token):
        piece = b_tokenizer.id_to_piece(token)
        return (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        b_ids = b_tokenizer.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return []
        a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        ends = list(accumulate(map(len, a_encoding.tokens))), list(
            accumulate(len(get_piece_bytes(token)) for token in b_ids)
        )
        boundaries = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in boundaries]
        for side, ids in enumerate((a_encoding.ids, b_ids)):
            for token, group in zip(ids, np.searchsorted(boundaries, ends[side])):
                groups[group][side].append(token)
        return groups

    return align_text


def reference_scores(rows, align_text):
    groups_by_doc = [align_text(row[1]) for row in rows]
    links_by_doc = [Counter() for _ in rows]
    for groups, links in zip(groups_by_doc, links_by_doc):
        for a_ids, b_ids in groups:
            for a in set(a_ids):
                for b in set(b_ids):
                    links[a, b] += a_ids.count(a) * b_ids.count(b)
    doc_freq = Counter(pair for links in links_by_doc for pair in links)
    max_doc_freq = defaultdict(int)
    for (a, _), count in doc_freq.items():
        max_doc_freq[a] = max(max_doc_freq[a], count)
    for row, groups, links in zip(rows, groups_by_doc, links_by_doc):
        yield (
            row[0],
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                occurrences
                for pair, occurrences in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(occurrences * doc_freq[pair] for pair, occurrences in links.items()),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(["ab", "ab", "ab", "a", "b", "abc"]), max_size=80))
def test_shared_boundaries_match_offset_intersection(labels):
    a_ends, b_ends, known_ends = (
        np.flatnonzero([side in label for label in [*labels, "abc"]]) + 1
        for side in "abc"
    )
    split_indices = (
        np.searchsorted(ends, [0, *known_ends], side="right")
        for ends in (a_ends, b_ends)
    )
    a_mask, b_mask = find_shared_boundaries(a_ends, b_ends, *split_indices)
    assert (
        a_ends[a_mask].tolist()
        == b_ends[b_mask].tolist()
        == sorted({*a_ends} & {*b_ends})
    )


def test_long_matching_run_needs_few_probes(monkeypatch):
    probes, original_ranges = [], alignment.ranges
    monkeypatch.setattr(
        alignment,
        "ranges",
        lambda *window: probes.append(window) or original_ranges(*window),
    )
    a_ends = np.arange(1, 100_001)
    a_mask, b_mask = find_shared_boundaries(
        a_ends, np.delete(a_ends, 50_000), np.array([0, 100_000]), np.array([0, 99_999])
    )
    assert (
        np.flatnonzero(~a_mask).tolist() == [50_000]
        and b_mask.all()
        and len(probes) <= 32
    )


def test_alignment_matches_reference_on_edge_cases_and_random_texts(
    spark, plain_groups, monkeypatch
):
    rng = random.Random(6)
    fragments = [
        *EDGE_CASE_FRAGMENTS,
        " ",
        " ",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        " ",
        " ",
        " ",
        "�",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 16))) for _ in range(3000)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [*texts, "a ▁ b", " ", "a ", "=" * 5000, "ha" * 3000, " " * 999], 100
        ),
    ]
    aligned = align_documents(with_conflicting_columns(create_docs_df(spark, rows)))
    counts = count_links(aligned)
    expected = to_multiset(reference_scores(rows, plain_groups))
    scored = score_links(aligned, counts)
    assert to_multiset(scored) == expected and "Exchange" not in get_physical_plan(
        scored
    )

    monkeypatch.setattr(alignment, "PAIRS_PER_PASS", counts.count() // 3 + 1)
    assert to_multiset(score_links(aligned, counts)) == expected


def test_report_matches_reference_tokenizers(spark, data_root, plain_groups):
    data_dir = str(data_root / "sf0.001")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    scores = reference_scores(rows, plain_groups)
    expected = (
        (*values, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *values, groups in scores
    )
    assert to_multiset(token_alignment_report(spark, data_dir)) == to_multiset(expected)


def test_links_missing_from_counts_score_zero(spark, no_docs):
    aligned = align_documents(create_docs_df(spark, [(1, "the the"), (2, None)]))
    empty_df = align_documents(no_docs)
    assert score_links(empty_df, count_links(empty_df)).collect() == []
    scored = score_links(aligned, count_links(empty_df)).drop("groups")
    assert to_multiset(scored) == to_multiset(
        [(1, 2, 2, 2, 2, 0, 0), (2, 0, 0, 0, 0, 0, 0)]
    )
