"""Test secret scanning against Python regular expressions. All credentials in this file are fake."""

import hashlib
import random
import re
import string

from shelfcast.llm.queries import secret_report
from shelfcast.llm.secret_scan import classify_candidates, scan_secrets
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_docs_df,
    with_conflicting_columns,
)

BASE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)
EDGE_CASE_TEXTS = [
    "😀é TOKEN\" : '0123456789abcdef0123' and ApiKey=AKIAQWERTY12345678Z",
    'token=secret: "hidden_by_the_match_before" passwd=elevenchars password=twelve_chars',
    "AKIA1234567890123 AKIA12345678901234 AKIAAKIA1234567890 0123456789abcde 0123456789abcdef",
    "paſſword=not_an_ascii_key Koken=x secret\t=tab_is_no_space",
    "0123456789abcdef " * 3000,
]


def find_base_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, end, kind in sorted(spans))


def test_base_spans_for_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_TEXTS, 100),
        (100, EDGE_CASE_TEXTS[0]),
        (None, EDGE_CASE_TEXTS[2]),
    ]
    scanned_rows = scan_secrets(
        with_conflicting_columns(create_docs_df(spark, rows))
    ).collect()
    actual = [
        (row.doc_id, tuple(secret[:3] for secret in row.secrets if secret.base))
        for row in scanned_rows
    ]
    assert to_multiset(actual) == to_multiset(
        (row[0], find_base_spans(row[1])) for row in rows
    )


def test_report_matches_brute_force_and_uses_no_python_udfs(
    spark, sample_dir, sample_rows
):
    def expected_row(doc_id, text):
        spans = find_base_spans(text, whole_matches=True)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        return (
            doc_id,
            *(sum(span[0] == rule[0] for span in spans) for rule in BASE_RULES),
            digest,
        )

    report = secret_report(spark, sample_dir)
    assert to_multiset(row[:5] for row in report.collect()) == to_multiset(
        expected_row(*row[:2]) for row in sample_rows
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report))


def test_ownership_separates_examples_from_live_credentials(spark):
    example_token = "ghp_x7Kq2Lm9Zt4Rw8Yb3Nc6Vd1"
    live_token = "h3Jk8Pq1Ws6Ed9Rf4Tg7Yh2Uj5"
    shared_secret = "password=q8Zr2Lx7Vm4Tb9"
    rows = [
        *((i, example_token, None, f"owner{i}") for i in range(3)),
        *((10 + i, f"key {live_token}", None, "alone") for i in range(5)),
        (20, shared_secret, None, "a"),
        (21, shared_secret, None, None),
        (30, "password=your_password_here", None, "a"),
        (40, "AbstractSingletonProxyFactoryBean2", None, "a"),
    ]
    docs = create_docs_df(spark, rows)
    classified_df = (
        classify_candidates(docs)
        .where("doc_id % 10 = 0")
        .select("doc_id", "n_repositories", "n_owners", "verdict")
    )
    assert sorted(classified_df.collect()) == [
        (0, 3, 3, "example"),
        (10, 5, 1, "live"),
        (20, 2, 2, "shared"),
        (30, 1, 1, "weak"),
        (40, 1, 1, "weak"),
    ]
    spans_by_doc = {
        row.doc_id: [secret[:3] for secret in row.secrets]
        for row in scan_secrets(docs).collect()
    }
    assert [spans_by_doc[i] for i in (0, 10, 30, 40)] == [
        [],
        [("token", 4, 30)],
        [("assign", 9, 27)],
        [],
    ]


def test_report_contains_base_spans_and_single_owner_tokens(spark, tmp_path):
    rng = random.Random(1)
    alphabets = (string.ascii_lowercase[6:], string.ascii_uppercase, string.digits)
    tokens = [
        "".join(rng.choice(alphabets[pos % 3]) for pos in range(30)) for _ in range(60)
    ]
    parts = [
        *tokens,
        *EDGE_CASE_TEXTS[:3],
        "AbstractSingletonProxyFactoryBean2",
        "😀 plain",
    ]
    rows = [
        (
            i,
            " ".join(rng.choices(parts, k=i % 4)),
            None,
            rng.choice(["a", "b", "c", None]),
        )
        for i in range(80)
    ]
    create_docs_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    live_tokens = [
        token
        for token in tokens
        if len({row[3] for row in rows if token in row[1]}) == 1
    ]

    def expected_spans(text):
        token_spans = [
            ("token", *match.span())
            for token in live_tokens
            for match in re.finditer(token, text)
        ]
        spans = sorted(
            [*find_base_spans(text, whole_matches=True), *token_spans],
            key=lambda span: span[1],
        )
        return ",".join(":".join(map(str, span)) for span in spans)

    assert 0 < len(live_tokens) < 40
    assert to_multiset(
        secret_report(spark, tmp_path).select("doc_id", "spans")
    ) == to_multiset((r[0], expected_spans(r[1])) for r in rows)


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = ['😀 token = "0123456789abcdef"', "AKIA0123456789TOKEN=0123456789ab"]
    create_docs_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = ["assign:2:27,hex:11:27", "access:0:19,assign:14:32"]
    assert secret_report(spark, tmp_path).sort("doc_id").select(
        "spans", "base_sha256"
    ).collect() == [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in expected
    ]


def test_empty_input(no_docs):
    assert scan_secrets(no_docs).collect() == []
