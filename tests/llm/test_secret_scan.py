"""Tests that pattern matching and novelty detection find secrets but ignore identifiers and placeholders.

All credentials here are fake test data and grant no access.
"""

import hashlib
import random
import re
import string

import pytest

from marketloom.llm import jobs
from marketloom.llm.secret_scan import (
    NoveltyDetector,
    find_secrets,
    redact_secrets,
    with_secrets,
)
from tests.llm.corpus import (
    Doc,
    to_arrow_table,
    collect_and_assert_input_preserved,
    create_documents_df,
    generate_text,
    with_colliding_columns,
)


def random_string(length, seed=0, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


# Fake credentials for testing.
FAKE_ACCESS_KEY = "AKIA" + random_string(
    16, alphabet=string.ascii_uppercase + string.digits
)
FAKE_HEX_SECRET = random_string(32, alphabet="0123456789abcdef")


def find_secret_matches(text):
    return [(kind, text[start:end]) for kind, start, end in find_secrets(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('😀 "PassWord" :  "hunter22"', [("assign", "hunter22")]),
        ("token=token: abcdefgh", []),
        ("password = short", []),
        ("paſſword = abcdefgh toKen = abcdefgh", []),
        (
            f"api_key={FAKE_ACCESS_KEY}",
            [("assign", FAKE_ACCESS_KEY), ("access", FAKE_ACCESS_KEY)],
        ),
        (
            f"{FAKE_HEX_SECRET} secret:{FAKE_HEX_SECRET}",
            [
                ("hex", FAKE_HEX_SECRET),
                ("assign", FAKE_HEX_SECRET),
                ("hex", FAKE_HEX_SECRET),
            ],
        ),
        (
            f"{FAKE_ACCESS_KEY[:-1]} {FAKE_HEX_SECRET[:23]} {FAKE_HEX_SECRET[:24]}",
            [("hex", FAKE_HEX_SECRET[:24])],
        ),
    ],
)
def test_detects_known_patterns(text, expected):
    assert find_secret_matches(text) == expected


def test_whole_assignment_span_includes_name_but_length_check_uses_value():
    text = f'😀 password=short, my_Token = "{FAKE_HEX_SECRET}"'
    assert find_secrets(text, whole_assignments=True) == [
        ("assign", 21, 62),
        ("hex", 30, 62),
    ]
    assert find_secrets(text) == [("assign", 30, 62), ("hex", 30, 62)]


@pytest.mark.parametrize(
    "template",
    [
        "Authorization: Bearer {}",
        'signingKey = "{}"',
        "redis://cache:{}@db.example",
        "export SESSION_ID={}\n",
    ],
)
@pytest.mark.parametrize("length", [20, 40, 300])
def test_flags_random_strings_in_sensitive_contexts_as_novel(template, length):
    for seed in range(10):
        secret = random_string(length, seed)
        assert find_secret_matches(
            f"{generate_text(seed, 200)} {template.format(secret)} {generate_text(-1, 50)}"
        ) == [("novel", secret)]


@pytest.mark.parametrize(
    "template",
    [
        "pwd={}",
        "redis://cache:{}@db",
        'DB_PASS: "{}"',
        "login --password {} -v",
        "/in?pwd={}&user=me",
        "pass pwd={}",
    ],
)
# Fake passwords for testing.
@pytest.mark.parametrize(
    "password",
    [
        "Xk9fQ2",
        "Xk9fQ2z7Lm4p",
        "Xk9@fQ2&z7?Lm4p",
        f"{random_string(20)}@{random_string(9, 1)}",
    ],
)
def test_matches_full_password_when_short_or_with_special_characters(
    template, password
):
    assert find_secret_matches(template.format(password)) == [("novel", password)]


def test_password_span_extends_past_assignment_match():
    # Fake password for testing.
    assert find_secret_matches('password = "Xk9fQ2@z7;L(m4"') == [
        ("assign", "Xk9fQ2"),
        ("novel", "Xk9fQ2@z7;L(m4"),
    ]


def test_minimum_lengths_are_configurable():
    secret = random_string(12)
    assert (
        find_secrets(f"key={secret}")
        == find_secrets(f"pwd={secret}", NoveltyDetector(min_password_length=13))
        == []
    )
    assert find_secrets(f"key={secret}", NoveltyDetector(min_length=12)) == [
        ("novel", 4, 16)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "pwd = os.getcwd()",
        "PWD=/home/jack",
        "redis://cache:${DB_PW}@db",
        'pwd = "[REDACTED]"',
        "We pass Zurich. Is the password tricky?",
        "http://localhost:8080/users/@me",
    ],
)
def test_short_words_and_placeholders_are_not_flagged_as_passwords(text):
    assert find_secret_matches(text) == []


def test_detects_prefixed_tokens_and_private_keys_without_assignment():
    token = "ghp_" + random_string(36, seed=99)
    key_body = "\n".join(random_string(64, line) for line in range(12))
    text = f"see {token} and\n-----BEGIN PRIVATE KEY-----\n{key_body}\n-----END"
    assert find_secret_matches(text) == [("novel", token), ("novel", key_body)]


@pytest.mark.parametrize(
    "text",
    [
        "auth = self.configuration.credentials",
        "signing_key: YOUR_SIGNING_KEY_HERE",
        "key = getAuthenticationToken()",
        "keyfile: /var/run/secrets/kubernetes.io/serviceaccount",
        "session = xxxxxxxxxxxxxxxxxxxxxxxx",
        "Her key responsibilities grew.",
        f"The build's checksum is {random_string(40)}, says the author {random_string(20, 1)}.",
    ],
)
def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(text):
    assert find_secret_matches(text) == []


def test_context_suppresses_identifiers_but_not_repeated_secrets():
    name = random_string(24)
    assert find_secret_matches(f"def {name}_1(): pass\nkey = {name}_2") == []
    assert find_secret_matches(f"key = {name}\n" * 200) == [("novel", name)] * 200
    assert find_secrets(f"key = {name}", NoveltyDetector(identifiers=[name])) == []


def test_ignores_edge_case_rows_and_detects_secret_at_end_of_long_text(spark, odd):
    rows = [*odd[0], Doc(999, f"é{' ' * 3_000_000}{FAKE_HEX_SECRET}")]
    results = collect_and_assert_input_preserved(
        with_secrets(with_colliding_columns(create_documents_df(spark, rows))),
        rows,
        ["secrets"],
    )
    assert [tuple(span) for row in results for span in row["secrets"]] == [
        ("hex", 3_000_001, 3_000_033)
    ]


@pytest.mark.parametrize("filler", [".", "\n", " ", "=", "key "])
def test_scans_long_repetitive_input_in_linear_time(filler):
    assert find_secrets(f"PRIVATE KEY-----{filler * 300_000}") == []


def test_redaction_removes_all_secrets(spark):
    rows = [
        Doc(
            1,
            f'{FAKE_HEX_SECRET} é token = "{FAKE_HEX_SECRET}", key: {random_string(30)}',
        ),
        Doc(2, None),
        Doc(3, " clean\n"),
    ]
    redacted_df = redact_secrets(
        with_colliding_columns(create_documents_df(spark, rows))
    )
    assert sorted(
        redacted_df.select("doc_id", "text", "n_secrets", "masked").collect()
    ) == [
        (1, '[REDACTED] é token = "[REDACTED]", key: [REDACTED]', 4, "mine"),
        (2, None, 0, "mine"),
        (3, " clean\n", 0, "mine"),
    ]
    assert with_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()


def test_job_returns_spans_and_digests(spark, tmp_path):
    rows = [
        Doc(1, f"apikey={FAKE_HEX_SECRET} key: {random_string(30)} {FAKE_ACCESS_KEY}"),
        Doc(2, None),
    ]
    spark.createDataFrame(to_arrow_table(rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pattern_spans = "assign:0:39,hex:7:39,access:76:96"
    all_spans = "assign:0:39,hex:7:39,novel:45:75,access:76:96"
    assert sorted(jobs.secret_spans(spark, str(tmp_path)).collect()) == [
        (1, 1, 1, 1, hashlib.sha256(pattern_spans.encode()).hexdigest(), all_spans, 1),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0),
    ]


def test_no_false_positives_on_sample_data(spark, sample_dir, sample_documents):
    flagged_ids = {
        row.doc_id
        for row in jobs.secret_spans(spark, sample_dir).filter("spans != ''").collect()
    }
    assert flagged_ids == {
        doc_id
        for doc_id, row in sample_documents.items()
        if re.search('(?i)token = "', row["text"])
    }


def test_empty_input_returns_no_rows(no_documents):
    assert with_secrets(no_documents).collect() == []


def reference_secret_spans(text):
    """Return the spans of the three known secret patterns, scanning character by character without regexes."""

    def skip_chars(pos, allowed, max_chars=None):
        return (
            pos
            + len(text[pos:][:max_chars])
            - len(text[pos:][:max_chars].lstrip(allowed))
        )

    def match_assignment(pos):
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if (
                text[pos : pos + len(name)].isascii()
                and text[pos : pos + len(name)].lower() == name
            ):
                operator_pos = skip_chars(skip_chars(pos + len(name), "\"'", 1), " ")
                start = skip_chars(skip_chars(operator_pos + 1, " "), "\"'", 1)
                end = skip_chars(start, string.ascii_letters + string.digits + "+/_.=-")
                return (
                    (start, end)
                    if text[operator_pos : operator_pos + 1] in (":", "=")
                    and end > start
                    else None
                )

    def match_access_key(pos):
        return (
            (pos, skip_chars(pos, string.ascii_uppercase + string.digits))
            if text.startswith("AKIA", pos)
            else None
        )

    def match_hex(pos):
        return pos, skip_chars(pos, "0123456789abcdef")

    spans = []
    for kind, matcher, min_length in (
        ("assign", match_assignment, 6),
        ("access", match_access_key, 20),
        ("hex", match_hex, 24),
    ):
        pos = 0
        while pos < len(text):
            start, end = matcher(pos) or (pos, pos)
            spans += [(kind, pos, end)] * (end - start >= min_length)
            pos = max(end, pos + 1)
    return sorted(spans, key=lambda span: span[1])


def test_job_counts_and_digests_match_reference_scanner(spark, tmp_path):
    rng = random.Random(0)
    names = ["password", "PASSWD", "Secret", "token", "api_key", "apiKey", "paſswd"]
    fragments = [
        *(
            f"{name}{separator}"
            for name in names
            for separator in ("=", '" : "', " ", "':")
        ),
        *" \n'=:😀-",
        "AKIA",
        "abc",
    ]
    fragments += [
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:19],
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:12],
        "Z",
    ] * 2
    rows = [Doc(n, "".join(rng.choices(fragments, k=n % 30))) for n in range(400)] + [
        Doc(400, None)
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    results = jobs.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    for doc, row in zip(rows, results, strict=True):
        spans = reference_secret_spans(doc.text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(row[1:5]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ]
    assert min(sum(row[column] for row in results) for column in (1, 2, 3)) > 100
