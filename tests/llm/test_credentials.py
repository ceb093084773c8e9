"""All keys, passwords and hosts in these tests are fake."""

import hashlib
import random
import re

from candlemill.llm.credentials import redact_secrets, scan_secrets
from candlemill.llm.queries import secret_findings
from tests.llm.support import collect_by_id, create_text_df, get_physical_plan
from tests.support.spark import collect_sorted_tuples

KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "MadeUp0for/This1Test+Only2MadeUp0for/Thi"
HEX = "0123456789abcdef" * 2
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_findings(text):
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for _, _, span in findings]


def collect_findings(spark, texts, **options):
    findings_per_doc = collect_by_id(
        scan_secrets(create_text_df(spark, texts), **options), "secrets"
    )
    return [
        [
            (finding.kind, text[finding.start : finding.end], finding.linked)
            for finding in findings
        ]
        for text, findings in zip(texts, findings_per_doc)
    ]


def test_strong_findings_match_reference_regexes(spark, corpus_texts, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "é🦜",
    ]
    fragments += ["abc", "user", "AKIA", "A1" * 8, "0f" * 6]
    texts = [*corpus_texts, None, "", "token=token =abcdefg"]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    create_text_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(secret_findings(spark, str(tmp_path)).collect())
    assert min(sum(row[col_index] for row in rows) for col_index in (1, 2, 3)) > 20
    for row, text in zip(rows, texts, strict=True):
        spans = reference_findings(text)
        counts = tuple(
            sum(span.startswith(kind) for span in spans) for kind, *_ in REFERENCE_RULES
        )
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        '🦜 Token = "abcdef"': "assign:2:17",
        "password=abcde": "",
        f"secret={HEX}": "assign:0:39,hex:7:39",
        "user=alice token=abcdef": "account:5:10,assign:11:23",
    }
    create_text_df(spark, list(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_by_id(secret_findings(spark, str(tmp_path)), "spans") == list(
        cases.values()
    )


def test_weak_findings_require_complementary_match_in_same_scope(spark):
    cases = {
        f"digest {FAKE_SECRET}": [],
        "user=alice host=db.example.org": [],
        f"https://example.org/d {FAKE_SECRET}": [],
        f"id {KEY_ID}\nkey {FAKE_SECRET}": [
            ("access", KEY_ID, True),
            ("opaque", FAKE_SECRET, True),
        ],
        f"id {KEY_ID}\n \nkey {FAKE_SECRET}": [("access", KEY_ID, False)],
        "user=alice\n[other]\npwd=abc": [],
        "pwd=abc; Login: alice": [
            ("passcode", "abc", True),
            ("account", "alice", True),
        ],
        "server=db:5432 password=x1": [
            ("endpoint", "db:5432", True),
            ("short_assign", "x1", True),
        ],
        "🦜 db://alice:pw@db.example.org/x": [
            ("url_user", "alice", True),
            ("url_password", "pw", True),
            ("endpoint", "db.example.org", True),
        ],
        "host=https://api.example.org/v1 token=abcdefgh": [
            ("endpoint", "api.example.org", True),
            ("assign", "abcdefgh", True),
        ],
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())


def test_max_gap_is_inclusive_regardless_of_bin_boundaries(spark):
    cases = [(offset, gap) for offset in range(12) for gap in (10, 11)]
    texts = [
        " " * offset + (" " * gap).join(parts)
        for parts in ([KEY_ID, FAKE_SECRET], [FAKE_SECRET, KEY_ID])
        for offset, gap in cases
    ]
    counts = [len(findings) for findings in collect_findings(spark, texts, max_gap=10)]
    assert counts == [2 if gap == 10 else 1 for _, gap in cases] * 2


def test_links_secret_key_to_key_id_across_long_session_token(spark):
    # A synthetic AWS profile populated with fake keys.
    profile = "[default]\naws_access_key_id={}\naws_session_token={}\naws_secret_access_key={}\n"
    texts = [
        profile.format(KEY_ID, FAKE_SECRET * repeats, FAKE_SECRET)
        for repeats in (10, 1_000)
    ]
    masked = profile.format(*["[REDACTED]"] * 3)
    assert collect_by_id(redact_secrets(create_text_df(spark, texts)), "text") == [
        masked,
        masked,
    ]


def test_gap_excludes_candidate_spans(spark):
    # Three rules match this fake value. Its "token=" prefix adds six code points to the gap.
    assignment = f"token=Z{HEX * 20}Z"
    texts = [
        f"{first} {assignment}{' ' * (gap - 7)}{last}"
        for first, last in ([KEY_ID, FAKE_SECRET], [FAKE_SECRET, KEY_ID])
        for gap in (10, 11)
    ]
    texts += [f"{KEY_ID} {assignment}\n\n{FAKE_SECRET}", f"user={FAKE_SECRET}"]
    detected = [
        ("opaque", FAKE_SECRET, True) in findings
        for findings in collect_findings(spark, texts, max_gap=10)
    ]
    assert detected == [True, False, True, False, False, False]


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    line = f'é🦜 token = "{HEX}" and {KEY_ID}{HEX}.\n'
    texts = [
        line,
        line * 3000,
        HEX,
        "db://alice:pw@db.example.org/x",
        "clean",
        "",
        None,
    ]
    redacted = redact_secrets(create_text_df(spark, texts))
    masked = 'é🦜 token = "[REDACTED]" and [REDACTED].\n'
    url = "db://[REDACTED]:[REDACTED]@[REDACTED]/x"
    assert collect_by_id(redacted, "text") == [
        masked,
        masked * 3000,
        "[REDACTED]",
        url,
        "clean",
        "",
        None,
    ]
    assert collect_sorted_tuples(scan_secrets(redacted), "secrets") == [([],)] * len(
        texts
    )


def test_plan_has_no_python_udfs_or_cartesian_joins(spark, monkeypatch):
    monkeypatch.setattr("candlemill.llm.credentials.materialize", lambda df: df)
    plan = get_physical_plan(
        redact_secrets(create_text_df(spark, [HEX]).repartition(2))
    )
    assert "LeftSemi" in plan and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plan
    )
